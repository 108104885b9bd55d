"""Detect leaked credentials in three stages of increasing cost.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is then evaluated only at
that rule's candidate offsets, as an anchored match. Finally, embedded checksums are validated. The scan
is linear in the text length, nearly independent of the number of rules, and requires no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm import checksums
from careledger.llm.columns import text_or_empty

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of ASCII credential.

    ``pattern`` is matched at the start of each case-insensitive occurrence of ``keywords``. A rule without keywords
    sets ``alphabet`` and is matched at the start of each run of at least ``min_length`` such characters. The secret is
    the named group ``secret`` if present, otherwise the full match; it must meet ``min_length`` and pass ``is_valid``.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    is_valid: Callable[[str], bool] | None = None


# Credential patterns that are not specific to any provider.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        keywords=("password", "passwd", "secret", "token", "apikey", "api_key"),
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", keywords=("AKIA",), min_length=20),
    SecretRule("hex", "[0-9a-f]+", alphabet="0123456789abcdef", min_length=24),
)

# Published formats with a checksum.
CHECKSUM_RULES = (
    SecretRule(
        "github_token",
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        is_valid=checksums.ends_in_crc32,
    ),
    SecretRule(
        "npm_token",
        r"\bnpm_[A-Za-z0-9]{36}\b",
        keywords=("npm_",),
        is_valid=checksums.ends_in_crc32,
    ),
    SecretRule(
        "wallet_key",
        rf"\b[xyzt]prv[{checksums.BASE58}]{{107}}\b",
        keywords=("xprv", "yprv", "zprv", "tprv"),
        is_valid=checksums.is_base58check,
    ),
    SecretRule(
        "age_key",
        rf"\bAGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}\b",
        keywords=("AGE-SECRET-KEY-1",),
        is_valid=checksums.is_bech32,
    ),
    SecretRule(
        "pgp_key",
        r"-----BEGIN (PGP PRIVATE KEY BLOCK)-----\r?\n(?:\w++: .{0,200}\n){0,8}[A-Za-z0-9+/=\s]++-----END \1-----",
        keywords=("-----BEGIN PGP PRIVATE",),
        is_valid=checksums.is_sound_armour,
    ),
)

# Published formats without a checksum, validated by the structure of their encoded payload instead.
STRUCTURED_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN ((?:RSA |DSA |EC |OPENSSH )?PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]++-----END \1-----",
        keywords=("-----BEGIN ",),
        is_valid=checksums.is_whole_key,
    ),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{20,}+",
        keywords=("eyJ",),
        is_valid=checksums.names_its_algorithm,
    ),
)

DEFAULT_RULES = GENERIC_RULES + CHECKSUM_RULES + STRUCTURED_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    whole_match: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of spans: ``kind``, ``start`` and exclusive ``end``, as zero-based code point offsets.

    Spans are sorted by start offset, then by rule order. Each rule takes its leftmost non-overlapping matches and
    drops those that fail validation; matches from different rules may overlap. Each row's full text is scanned
    independently, so ids may be null and duplicate rows get identical spans. Null or empty text yields no spans.
    Empty input returns an empty DataFrame. An existing ``secrets`` column is overwritten.

    A span covers only the secret or, with ``whole_match``, the full regex match, such as an assignment with its key.
    """

    @F.arrow_udf(SPANS_TYPE)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(rules, whole_match)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py()) for text in texts], _SPANS_ARROW_TYPE
            )

    return docs.withColumn("secrets", scan(text_or_empty()))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans. Nulls are preserved."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(rules)
        for texts in batches:
            redacted = [
                text and mask.join(scanner.harmless_parts(text))
                for text in texts.to_pylist()
            ]
            yield pa.array(redacted, pa.string())

    return docs.withColumn("text", redact("text"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, without exposing secret values."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


class _SecretScanner:
    """Scans text for secrets using rules compiled once per task."""

    def __init__(self, rules: Sequence[SecretRule], whole_match: bool = False):
        self.rules = rules
        self.whole_match = whole_match
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in map(str.lower, rule.keywords):
                self.keywords.add_word(
                    keyword,
                    [*self.keywords.get(keyword, []), (rule_index, len(keyword))],
                )
        self.keywords.make_automaton()
        self.alphabets = {
            rule_index: bytes(chr(code) in rule.alphabet for code in range(256))
            for rule_index, rule in enumerate(rules)
            if rule.alphabet
        }

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches = [
            (start, rule_index, end)
            for rule_index, offsets in self._hits(text).items()
            for start, end in self._confirm(rule_index, text, sorted(offsets))
        ]
        return [
            (self.rules[rule_index].kind, start, end)
            for start, rule_index, end in sorted(matches)
        ]

    def harmless_parts(self, text: str) -> Iterator[str]:
        cursor = 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                yield text[cursor:start]
            cursor = max(cursor, end)
        yield text[cursor:]

    def _hits(self, text: str) -> dict[int, list[int]]:
        # Encode one byte per code point to preserve offsets, which Unicode case folding could shift.
        ascii_bytes = text.encode("ascii", "replace")
        offsets_by_rule = defaultdict(list)
        if len(self.keywords):
            for end_index, keyword_rules in self.keywords.iter(
                ascii_bytes.lower().decode()
            ):
                for rule_index, length in keyword_rules:
                    offsets_by_rule[rule_index].append(end_index + 1 - length)
        for rule_index, alphabet in self.alphabets.items():
            flags = b"\0" + ascii_bytes.translate(alphabet)
            run_prefix = b"\0" + b"\1" * self.rules[rule_index].min_length
            start = -1
            while (start := flags.find(run_prefix, start + 1)) >= 0:
                offsets_by_rule[rule_index].append(start)
        return offsets_by_rule

    def _confirm(
        self, rule_index: int, text: str, offsets: Iterable[int]
    ) -> Iterator[tuple[int, int]]:
        rule = self.rules[rule_index]
        pattern = self.patterns[rule_index]
        group = pattern.groupindex.get("secret", 0)
        last_end = 0
        for offset in offsets:
            if offset >= last_end and (match := pattern.match(text, offset)):
                last_end, secret = match.end(), match[group]
                if len(secret) >= rule.min_length and (
                    rule.is_valid is None or rule.is_valid(secret)
                ):
                    yield match.span(0 if self.whole_match else group)
