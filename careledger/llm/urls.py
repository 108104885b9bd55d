"""Classify URLs with allow/block rules, falling back to a model trained on the rules' verdicts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import ascii_lower, lazy_case_when, text_or_empty
from careledger.llm.url_model import UrlModel, fit_url_model

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Allow or block rule for a lowercase host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and is ASCII-lowercased, and the path ends at ``?`` or ``#``. Both are empty
    if the URL is null or has no ``://``. Block rules take precedence over allow rules of the same length.
    """

    def build_case(rule: UrlRule) -> tuple[Column, Column]:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return host_matches & F.col("path").startswith(rule.path), result

    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    by_precedence = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    best_match = lazy_case_when(
        [build_case(rule) for rule in by_precedence],
        "struct<rule: string, verdict: string>",
    )
    return parsed.withColumns({"rule": best_match.rule, "verdict": best_match.verdict})


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, add ``score`` and ``block_probability`` for every URL, and fill in missing verdicts.

    A URL with no matching rule is blocked only if its probability is strictly above ``block_threshold``. If no
    ``model`` is given, one is fitted on all URLs that match a rule. The full URL is scored, with null treated as an
    empty string, and duplicate rows get the same verdict. Only ``url`` is read, and existing columns with the same
    names as the added ones are overwritten. Empty input returns an empty DataFrame.
    """
    with_rules = apply_rules(pages, rules)
    model = model or fit_url_model(
        with_rules.select("url", (F.col("verdict") == BLOCK).alias("is_rejected"))
    )
    scored = model.with_scores(with_rules)
    probability = model.probability(F.col("score"))
    verdict = F.coalesce(
        "verdict", F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.withColumns({"block_probability": probability, "verdict": verdict})
