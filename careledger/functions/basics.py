"""General-purpose column helpers used by the other expression modules."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger.rules import Bands

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given either a Column or its name, as Spark's built-in functions allow."""
    return F.col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio, or null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def coalesce_false(flag: ColumnOrName) -> Column:
    """Replace null with false."""
    return F.coalesce(flag, F.lit(False))


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def band_label(value: ColumnOrName, bands: Bands) -> Column:
    """Return the label of the band that contains a numeric value."""
    value = as_column(value)
    ranges = [
        (value <= upper_bound, label) for upper_bound, label in bands.up_to.items()
    ]
    return case_when([(value.isNull(), bands.missing), *ranges], bands.above)


def code_label(
    code: ColumnOrName, codes_by_label: Mapping[str, Sequence[str]], otherwise: str
) -> Column:
    """Map a code to its label. Unmapped and null codes default to ``otherwise``."""
    code = as_column(code)
    return case_when(
        ((code.isin(*codes), label) for label, codes in codes_by_label.items()),
        otherwise,
    )
