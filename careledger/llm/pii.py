"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value is validated and then permuted within the valid values of its type: a card number maps to another with a
valid check digit, and a date to another valid date. Pseudonyms are deterministic across documents and runs,
regardless of punctuation. No lookup table or shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import (
    lazy_case_when,
    let,
    extract_matches,
    text_or_empty,
    total,
)
from careledger.llm.feistel import FeistelPermutation

# Dates are permuted within the years 1900 to 2099. The product of the radices is the number of days in that range.
MIN_DATE = date(1900, 1, 1)
DAY_RADICES = [17, 4297]

# A match must not be part of a longer word or dotted number, although a date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?!(?!T\d\d:)[A-Za-z0-9]|\.\d)"

# Letters allowed in an email address: ASCII and accented Latin.
_LATIN_CHARS = r"A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\u024F"

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


@dataclass(frozen=True)
class PiiType:
    """A type of PII whose values contain a digit or an @. ``pseudonym`` returns null for an invalid match."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelPermutation], Column]


def _pseudonymise_email(value: Column, permutation: FeistelPermutation) -> Column:
    """Pseudonymise an email address, preserving the top-level domain and accented letters."""
    prefix = permutation.of_characters(
        F.regexp_replace(value, r"\.[A-Za-z]++$", ""), "email"
    )
    return F.concat_ws(".", prefix, F.substring_index(value, ".", -1))


def _pseudonymise_card(value: Column, permutation: FeistelPermutation) -> Column:
    """Pseudonymise a card number, preserving the leading industry digit and recomputing the Luhn check digit."""

    def with_check_digit(payload: Column) -> Column:
        digits = extract_matches(F.reverse(payload), ".").cast("array<int>")
        doubled = F.transform(digits, lambda digit, i: digit * (2 - i % 2))
        check_digit = F.pmod(
            -total(F.transform(doubled, lambda x: F.when(x > 9, x - 9).otherwise(x))),
            F.lit(10),
        )
        return F.concat(payload, check_digit.cast("string"))

    def permute_number(number: Column) -> Column:
        payload = F.left(number, F.length(number) - 1)
        permuted = F.concat(
            F.left(payload, F.lit(1)),
            permutation.of_characters(F.substr(payload, F.lit(2)), "card"),
        )
        return F.when(
            with_check_digit(payload) == number, let(permuted, with_check_digit)
        )

    return _transform_preserving_format(value, permute_number)


def _build_iban_pattern() -> str:
    """Build the IBAN regex. Country-specific lengths come first to avoid capturing a trailing ``BIC`` or amount."""
    country_patterns = [
        rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    fallback_pattern = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


def _pseudonymise_iban(value: Column, permutation: FeistelPermutation) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the mod-97 check digits."""

    def build_iban(country: Column, account: Column) -> Column:
        chars = extract_matches(F.concat(account, country, F.lit("00")), ".")
        remainder = F.aggregate(
            chars,
            F.lit(0),
            lambda acc, char: F.concat(acc, F.conv(char, 36, 10)).cast("int") % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    def permute_number(number: Column) -> Column:
        country = F.left(number, F.lit(2))
        account = F.substr(number, F.lit(5))
        pseudonym = let(
            permutation.of_characters(account, "iban"),
            lambda permuted: build_iban(country, permuted),
        )
        return F.when(build_iban(country, account) == number, pseudonym)

    return _transform_preserving_format(value, permute_number)


def _pseudonymise_ssn(value: Column, permutation: FeistelPermutation) -> Column:
    """Pseudonymise a social security number. A valid SSN has no all-zero part and an area below 900, excluding 666."""

    def format_ssn(digits: Column) -> Column:
        new_area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        let(permutation.of_digits(ranks, F.lit([898, 99, 9999]), "ssn"), format_ssn),
    )


def _pseudonymise_phone(value: Column, permutation: FeistelPermutation) -> Column:
    """Permute the ten digits after a North American number's optional 1, or all but the first two for other numbers."""

    def permute_number(number: Column) -> Column:
        prefix_len = (
            F.when(value.rlike(r"^\+[2-9]"), 2)
            .when(F.length(number) == 11, 1)
            .when(~value.startswith("+"), 0)
        )
        return F.concat(
            F.left(number, prefix_len),
            permutation.of_characters(F.substr(number, prefix_len + 1), "phone"),
        )

    return _transform_preserving_format(value, permute_number)


def _pseudonymise_ipv4(value: Column, permutation: FeistelPermutation) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    permuted = permutation.of_digits(octets, F.lit([256] * 4), "ipv4")
    return F.when(
        F.array_max(octets) < 256, F.array_join(permuted.cast("array<string>"), ".")
    )


def _date(value: Column, permutation: FeistelPermutation) -> Column:
    """Pseudonymise a date in ``yyyy-MM-dd``, ``dd.MM.yyyy`` or ``MM/dd/yyyy`` format."""

    def format_date(digits: Column) -> Column:
        new_date = F.date_add(
            F.lit(MIN_DATE), (digits[0] * DAY_RADICES[1] + digits[1]).cast("int")
        )
        template = (
            F.when(value.contains("."), "$3.$2.$1")
            .when(value.contains("/"), "$2/$3/$1")
            .otherwise("$0")
        )
        return F.regexp_replace(new_date.cast("string"), r"(\d+)-(\d+)-(\d+)", template)

    def permute_date(day_offset: Column) -> Column:
        digits = F.array(
            F.floor(day_offset / DAY_RADICES[1]), day_offset % DAY_RADICES[1]
        )
        pseudonym = let(
            permutation.of_digits(digits, F.lit(DAY_RADICES), "date"), format_date
        )
        return F.when(
            day_offset.between(0, DAY_RADICES[0] * DAY_RADICES[1] - 1), pseudonym
        )

    undotted = F.regexp_replace(value, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
    iso_date = F.regexp_replace(undotted, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return let(F.datediff(iso_date.try_cast("date"), F.lit(MIN_DATE)), permute_date)


PII_TYPES = (
    PiiType(
        "email",
        rf"(?<![{_LATIN_CHARS}._%+-])[{_LATIN_CHARS}0-9._%+-]++@(?:[{_LATIN_CHARS}0-9-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymise_email,
    ),
    PiiType("iban", _build_iban_pattern(), _pseudonymise_iban),
    PiiType(
        "card",
        r"[2-6]\d{12,18}|\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymise_phone,
    ),
    PiiType(
        "ipv4", r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}", _pseudonymise_ipv4
    ),
    PiiType("date", r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _date),
)


def pseudonymise(
    docs: DataFrame, secret: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Replace PII throughout ``text`` and add a ``pii`` column listing the types of the replaced values in order.

    Matches that fail validation and all other text are left unchanged. Null and empty texts are preserved and get an
    empty ``pii`` array. Rows are processed independently, so ids may be null and duplicate rows produce identical
    output. If two types match at the same position, the first in ``pii_types`` takes precedence. Empty input returns
    an empty result. An existing ``pii`` column is overwritten.
    """
    return _replace_pii(docs, FeistelPermutation(secret), pii_types)


def reidentify(
    docs: DataFrame, secret: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Reverse ``pseudonymise`` with the same secret, in order to answer a data subject access request."""
    return _replace_pii(docs, FeistelPermutation(secret, backwards=True), pii_types)


def _replace_pii(
    docs: DataFrame, permutation: FeistelPermutation, pii_types: Sequence[PiiType]
) -> DataFrame:
    pii_pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(pii_type.pattern for pii_type in pii_types)}){_RIGHT_BOUNDARY}"

    def pseudonymise_match(value: Column) -> Column:
        def build_branch(pii_type: PiiType) -> tuple[Column, Column]:
            pseudonym = pii_type.pseudonym(value, permutation)
            result = F.struct(
                F.lit(pii_type.name).alias("kind"),
                value.alias("old"),
                pseudonym.alias("new"),
            )
            return value.rlike(f"^(?:{pii_type.pattern})$"), result

        return lazy_case_when(
            [build_branch(pii_type) for pii_type in pii_types],
            "struct<kind: string, old: string, new: string>",
        )

    matches = F.when(
        F.col("text").rlike("[0-9@]"), extract_matches(text_or_empty(), pii_pattern)
    ).otherwise(F.array())
    results = F.col("pii")
    replacements = F.transform(results, lambda value: F.coalesce(value.new, value.old))
    new_text = F.coalesce(
        F.when(
            F.size(results) > 0, _interleave(F.split("text", pii_pattern), replacements)
        ),
        "text",
    )
    replaced_types = F.filter(results, lambda value: value.new.isNotNull()).kind
    return docs.withColumn("pii", F.transform(matches, pseudonymise_match)).withColumns(
        {"text": new_text, "pii": replaced_types}
    )


def _transform_preserving_format(
    value: Column, transform: Callable[[Column], Column]
) -> Column:
    """Apply ``transform`` to a value's letters and digits, then restore the original punctuation."""
    transformed = let(F.regexp_replace(value, "[^A-Z0-9]", ""), transform)
    return _interleave(F.split(value, "[A-Z0-9]"), extract_matches(transformed, "."))


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )
