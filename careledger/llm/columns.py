"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lazy_case_when(cases: Sequence[tuple[Column, Column]], result_type: str) -> Column:
    """Return the value of the first matching case, or null if none match. Later cases are not evaluated."""
    initial = F.when(F.lit(False), F.lit(None).cast(result_type))
    return reduce(lambda acc, case: acc.when(*case), cases, initial)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def count_occurrences(values: Column, target: str) -> Column:
    """Count the occurrences of ``target`` in an array."""
    return (F.size(values) - F.size(F.array_remove(values, target))).cast("long")


def packed(df: DataFrame, output_cols: Sequence[str], **temp_cols: Column) -> DataFrame:
    """Pack the input columns, except ``output_cols``, into a ``row`` struct and select ``temp_cols`` alongside it.

    This avoids name collisions with the caller's columns in joins and windows. Select ``row.*`` to unpack them.
    """
    quoted_cols = [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in output_cols
    ]
    return df.select(
        F.struct(*quoted_cols).alias("row"),
        *[column.alias(name) for name, column in temp_cols.items()],
    )
