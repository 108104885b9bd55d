"""Validation and parsing of lines in the CSV export format.

Each line is one comma-separated record. A whole field may be double-quoted, with inner quotes doubled.
Empty fields are null, dates and UTC timestamps must be valid, and amounts have at most two decimals.
Each line is validated independently with a single regex, so only the few invalid lines need further checks.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from careledger.functions.basics import case_when
from careledger.sources.schemas import AMOUNT, DAY, ENTITIES, TIMESTAMP

# Line validation statuses, in order of precedence.
SKIPPED = "skipped"
BAD_QUOTE = "bad_quote"
BAD_WIDTH = "bad_width"
BAD_VALUE = "bad_value"
ACCEPTED = "accepted"
LINE_STATUSES = (SKIPPED, BAD_QUOTE, BAD_WIDTH, BAD_VALUE, ACCEPTED)

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Matches any single field. Possessive quantifiers avoid a deep backtracking stack on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Spark's CSV parser treats the first two as end of input, and strips a leading byte-order mark.
_PARSER_SPECIAL_CHARS = ("\u0000", "\uffff", "\ufeff")

# Month-day pairs valid in any year, and the leap years in which 29 February is also valid.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_DATE_PATTERN = (
    rf"(?!0000)(?:\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})-02-29)"
)
_VALUE_PATTERNS = {
    DAY: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    AMOUNT: r"-?\d{1,16}(?:\.\d\d?)?",
}


def header_line(entity: str) -> str:
    """Return the expected CSV header for the entity."""
    return ",".join(ENTITIES[entity].names)


def is_valid_line(line: Column, entity: str) -> Column:
    """Check whether a line matches the entity's schema, with every field either valid or empty."""
    value_patterns = [_VALUE_PATTERNS.get(field.dataType) for field in ENTITIES[entity]]
    return _is_full_match(
        line,
        ",".join(
            f'(?:{pattern}|"(?:{pattern})?")?' if pattern else _FIELD_PATTERN
            for pattern in value_patterns
        ),
    )


def rejection_reason(line: Column, entity: str) -> Column:
    """Return the reason an invalid line is skipped or rejected."""
    return case_when(
        [
            (line.isin("", header_line(entity)), SKIPPED),
            (
                ~_is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
                BAD_QUOTE,
            ),
            (
                ~_is_full_match(
                    line, ",".join([_FIELD_PATTERN] * len(ENTITIES[entity]))
                ),
                BAD_WIDTH,
            ),
        ],
        BAD_VALUE,
    )


def verdict(line: Column, entity: str) -> Column:
    """Classify a line as one of ``LINE_STATUSES``."""
    return case_when(
        [(is_valid_line(line, entity), ACCEPTED)], rejection_reason(line, entity)
    )


def record(line: Column, entity: str) -> Column:
    """Parse a valid line into a struct with the entity's declared schema."""
    schema = ENTITIES[entity]
    regex_parsed = F.struct(
        *[
            _extract_field(line, index, field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        ]
    )
    has_special_chars = reduce(or_, map(line.contains, _PARSER_SPECIAL_CHARS))
    return F.when(has_special_chars, regex_parsed).otherwise(
        F.from_csv(line, schema.simpleString(), CSV_OPTIONS)
    )


def _extract_field(line: Column, index: int, data_type: DataType) -> Column:
    """Extract one field from a valid line by regex. Correct for any text, but slower than the CSV parser."""
    raw_field = F.regexp_extract(
        line, rf"\A(?:{_FIELD_PATTERN},){{{index}}}({_FIELD_PATTERN})", 1
    )
    unquoted = F.replace(
        F.regexp_replace(raw_field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    text = F.nullif(unquoted, F.lit(""))
    return (F.concat(text, F.lit("Z")) if data_type == TIMESTAMP else text).cast(
        data_type
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
