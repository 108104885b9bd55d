"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.sessions import plan_of

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "size",
    "identity",
    "digest",
    "start",
    "label",
    "_key",
    "_left",
    "a.b",
    "c`d",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def make_text(seed: object, num_words: int) -> str:
    """Generate deterministic text from synthetic words, nearly all of them distinct."""
    rng = random.Random(repr(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], **columns: pa.DataType
) -> DataFrame:
    """Build a DataFrame from the given rows and column types."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    return spark.createDataFrame(table)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from rows of ID, text and optional source."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a pages DataFrame from rows of ID, URL and optional HTML."""
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with collision-prone names, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def preserves_conflicting_columns(rows: Sequence, *extra_columns: str) -> bool:
    """Return whether ``rows`` is non-empty and every row has the ``with_conflicting_columns`` values intact."""
    return bool(rows) and all(
        row[name] == name
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


def is_jvm_only(df: DataFrame) -> bool:
    """Return whether the query plan runs entirely in the JVM."""
    return not re.search("Python|Pandas|Arrow", plan_of(df))
