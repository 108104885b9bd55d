"""Document quality rules, evaluated as a short-circuit cascade.

A document is rejected if any rule rejects it, so rule order affects the cost but not which documents
are kept. ``profile_rules`` measures each rule's run time and rejections on a sample, and ``order_rules``
greedily picks the rule with the most rejections per unit of time on the remaining documents (Babu et
al., "Adaptive Ordering of Pipelined Stream Filters", 2004). The cascade is a single CASE expression,
so it needs no shuffle and skips the remaining rules once a document is rejected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.blocklist import learn_blocklist
from careledger.llm.columns import (
    WORD_PATTERN,
    lazy_case_when,
    let,
    extract_matches,
    text_or_empty,
)
from careledger.llm.signals import (
    DEFAULT_BLOCKLIST,
    SIGNALS,
    TokenizedText,
    count_listed_words,
)

SAMPLE_ROWS = 1000

Signal = Callable[[str], Column]


@dataclass(frozen=True)
class QualityRule:
    """A named rejection rule. ``rejects`` looks up the ``SIGNALS`` it needs by name; a null result passes."""

    name: str
    rejects: Callable[[Signal], Column]


@dataclass(frozen=True)
class ProfileOutcome:
    """Document count and per-rule run time for sampled documents rejected by the same set of rules."""

    rejected_by: frozenset[str]
    documents: int
    nanoseconds: dict[str, int]


def make_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: float, at_least: int = 1
) -> QualityRule:
    """Build a rule on the ratio of two signals.

    It rejects a document if ``numerator`` reaches ``at_least`` and exceeds ``max_percent`` percent of ``denominator``.
    """

    def rejects(signal: Signal) -> Column:
        return let(
            signal(numerator),
            lambda count: (count >= at_least)
            & (100 * count > max_percent * signal(denominator)),
        )

    return QualityRule(name, rejects)


def abusive(blocklist: Sequence[str] = ()) -> QualityRule:
    """Build a rule that rejects a document if at least two of its words, and more than 1%, are blocklisted.

    ``blocklist`` extends ``DEFAULT_BLOCKLIST`` and must be lowercase.
    """

    def rejects(signal: Signal) -> Column:
        match_count = count_listed_words(
            text_or_empty(), sorted({*DEFAULT_BLOCKLIST, *blocklist})
        ).cast("long")
        return let(
            match_count, lambda count: (count >= 2) & (100 * count > signal("n_words"))
        )

    return QualityRule("abusive", rejects)


TOO_SHORT = QualityRule("too_short", lambda signal: signal("n_words") < 20)
REPETITIVE = make_ratio_rule("repetitive", "n_repeat_words", "n_words", 30)
HEURISTIC_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "odd_word_length",
        lambda signal: ~F.try_divide(signal("word_chars"), signal("n_words")).between(
            3, 12
        ),
    ),
    make_ratio_rule("symbols", "n_symbols", "n_words", 10),
    make_ratio_rule("duplicate_lines", "n_dup_lines", "n_lines", 30, at_least=3),
    make_ratio_rule("shouting", "n_capitals", "word_chars", 40),
    make_ratio_rule("digits", "n_digits", "word_chars", 50),
)
DEFAULT_RULES = (*HEURISTIC_RULES, abusive())


def build_quality_rules(
    docs: DataFrame, labels: DataFrame | None
) -> tuple[QualityRule, ...]:
    """Return ``DEFAULT_RULES``, extending the blocklist with ``learn_blocklist`` if ``labels`` are provided."""
    return (
        DEFAULT_RULES
        if labels is None
        else (*HEURISTIC_RULES, abusive(learn_blocklist(docs, labels)))
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Order the rules by profiling about ``sample_rows`` documents, then run ``apply_cascade`` on the full input."""
    return apply_cascade(
        docs,
        order_rules(rules, profile_rules(docs, rules, report, sample_rows)),
        report,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    ordered = order_rules(rules, profile_rules(docs, rules))
    return docs.filter(
        _with_signals((), lambda signal: _first_rejection(ordered, signal)).isNull()
    )


def apply_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first rule that rejects the document), ``kept`` and the signals listed in ``report``.

    Reported signals are computed for every document and reused by the rules. Each row is evaluated independently on
    its full text, so ids may be null and duplicate rows get identical results. Null text is treated as empty, with
    no words. A ratio exactly at its threshold passes. Empty input returns an empty result. Existing output columns
    are overwritten.
    """

    def build_result(signal: Signal) -> Column:
        return F.struct(
            *[signal(name).alias(name) for name in report],
            _first_rejection(rules, signal).alias("rule")
        )

    evaluated = docs.withColumn("kept", _with_signals(report, build_result))
    signal_cols = {name: F.col("kept")[name] for name in report}
    return evaluated.withColumns(
        {
            **signal_cols,
            "rejected_by": F.col("kept").rule,
            "kept": F.col("kept").rule.isNull(),
        }
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[ProfileOutcome]:
    """Profile every rule on a uniform sample, returning at most one outcome per sampled document.

    Each rule is timed on the executors, so the timings exclude scheduling and scan overhead.
    """

    def time_rules(signal: Signal) -> Column:
        return F.array(
            *[
                F.struct(
                    _nano_time().alias("began"),
                    rule.rejects(signal).alias("rejects"),
                    _nano_time().alias("ended"),
                )
                for rule in rules
            ]
        )

    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = F.col("trials")
    duration_aggs = [
        F.sum(trials[i].ended - trials[i].began) for i in range(len(rules))
    ]
    by_outcome = sample.select(
        _with_signals(report, time_rules).alias("trials")
    ).groupBy(trials.rejects)
    names = [rule.name for rule in rules]
    return [
        ProfileOutcome(
            frozenset(name for name, rejects in zip(names, results) if rejects),
            count,
            dict(zip(names, durations)),
        )
        for results, count, *durations in by_outcome.agg(
            F.count("*"), *duration_aggs
        ).collect()
    ]


def order_rules(
    rules: Sequence[QualityRule], outcomes: Sequence[ProfileOutcome]
) -> list[QualityRule]:
    """Order rules by descending rejections per unit cost, measured on the documents that pass all earlier rules.

    Rules that reject no additional documents come last, cheapest first. Ties preserve the input order.
    """
    remaining, ordered = list(rules), []
    while remaining:
        best = max(remaining, key=lambda rule: _score_rule(rule, outcomes))
        remaining.remove(best)
        ordered.append(best)
        outcomes = [
            outcome for outcome in outcomes if best.name not in outcome.rejected_by
        ]
    return ordered


def _score_rule(
    rule: QualityRule, outcomes: Sequence[ProfileOutcome]
) -> tuple[float, int]:
    cost = max(sum(outcome.nanoseconds[rule.name] for outcome in outcomes), 1)
    return (
        sum(
            outcome.documents
            for outcome in outcomes
            if rule.name in outcome.rejected_by
        )
        / cost,
        -cost,
    )


def _nano_time() -> Column:
    return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")


def _with_signals(
    report: Sequence[str], build_expr: Callable[[Signal], Column]
) -> Column:
    """Call ``build_expr`` with a signal lookup. Signals in ``report`` are precomputed; the rest are computed lazily."""

    def with_words(words: Column) -> Column:
        def compute_signal(name: str) -> Column:
            return SIGNALS[name](TokenizedText(text_or_empty(), words)).cast("long")

        reported = F.struct(*[compute_signal(name).alias(name) for name in report])
        return let(
            reported,
            lambda cached: build_expr(
                lambda name: cached[name] if name in report else compute_signal(name)
            ),
        )

    return let(extract_matches(text_or_empty(), WORD_PATTERN), with_words)


def _first_rejection(rules: Sequence[QualityRule], signal: Signal) -> Column:
    return lazy_case_when(
        [(rule.rejects(signal), F.lit(rule.name)) for rule in rules], "string"
    )
