"""Classify URLs by the likelihood ratio of two character-level language models.

Each class has a variable-order Markov model: all n-grams in its URLs are counted, and each character is predicted
from the longest observed context, so the order adapts to the data. Witten-Bell interpolation assigns the remaining
probability mass to the next shorter context. A URL's score is its per-character log-likelihood ratio, which is
calibrated to a probability by isotonic regression on held-out URLs.

Rare contexts overfit to noisy labels. Instead of pruning them, the model gives the shorter context a prior weight
that is tuned on the held-out URLs.

The counts grow with the input, so they remain in a DataFrame. URLs are scored in blocks, each joined to only the
counts it needs, so task memory depends on block size rather than model size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import lookup_join
from careledger.runtime.scratch import materialize, create_scratch_folder

MAX_CONTEXT = 5

# Approximate number of characters per block of distinct URLs. Affects only how work is partitioned, not the scores.
BLOCK_CHARACTERS = 100_000

# Distinct URLs are hashed into this many folds, one of which is held out of training for calibration.
CALIBRATION_FOLDS = 5

# Candidate prior weights, as pseudo-counts. 0 is plain Witten-Bell, and ties go to the earliest candidate.
PRIORS = (0, 4, 16, 64, 256, 1024)

# Base probability of a character with no known context, and the start and end markers used to pad a URL.
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_START, _END = "\x02", "\x03"


class MarkovModel:
    """Markov model for one class, built from a subset of the rows in ``UrlModel.counts``."""

    def __init__(self, counts: pa.Table, is_rejected: bool):
        class_counts = counts.filter(counts["is_rejected"].to_numpy() == is_rejected)
        ngrams = class_counts["gram"].to_pylist()
        self.seen, self.followed, self.followers = (
            dict(zip(ngrams, class_counts[name].to_numpy().tolist()))
            for name in ("seen", "followed", "followers")
        )

    def probability(self, ngram: str, prior: float) -> float:
        """Return the smoothed probability of the n-gram's last character given the preceding characters."""
        estimate = _UNSEEN_CHAR_PROBABILITY
        for start in reversed(range(len(ngram))):
            context = ngram[start:-1]
            if num_successors := self.followers.get(context):
                count = self.seen.get(ngram[start:], 0)
                backoff_weight = num_successors + prior
                estimate = (count + backoff_weight * estimate) / (
                    self.followed[context] + backoff_weight
                )
        return estimate


@dataclass
class UrlModel:
    """N-gram ``counts`` for both Markov models, plus calibration thresholds (``steps``) and probabilities (``levels``).

    For each ``is_rejected`` and ``gram``, the table stores the occurrence count (``seen``), the count as a context
    (``followed``) and the number of distinct next characters (``followers``). The counts are scratch data owned by
    the Spark application that fitted the model.
    """

    counts: DataFrame
    max_context: int
    prior: float = 0
    steps: tuple[float, ...] = ()
    levels: tuple[float, ...] = (0.5,)

    def with_scores(
        self, df: DataFrame, block_characters: int = BLOCK_CHARACTERS
    ) -> DataFrame:
        """Add ``score``: each ``url``'s log-likelihood ratio of rejected to accepted, in nats per character."""
        return self.with_trial_scores(df, [self.prior], block_characters).withColumn(
            "score", F.col("score")[0]
        )

    def with_trial_scores(
        self,
        df: DataFrame,
        priors: Sequence[float],
        block_characters: int = BLOCK_CHARACTERS,
    ) -> DataFrame:
        """Like ``with_scores``, but ``score`` is an array with one element per value in ``priors``."""
        # Positional names avoid collisions with internal columns and, unlike struct fields, allow column pruning.
        input_df = df.drop("score")
        positional_cols = [f"column_{i}" for i in range(len(input_df.columns))]
        padded = input_df.select("*", _pad_url(F.col("url"), self.max_context)).toDF(
            *positional_cols, "url"
        )
        with create_scratch_folder(df.sparkSession, "urls") as scratch:
            urls = materialize(padded.select("url").distinct(), "urls", scratch)
            num_blocks = (
                urls.agg(F.sum(F.length("url"))).first()[0] or 0
            ) // block_characters + 1
            bucketed = urls.withColumn(
                "block", F.pmod(F.xxhash64("url"), F.lit(num_blocks))
            )
            scores = materialize(
                _score_blocks(bucketed, self.counts, self.max_context + 1, priors),
                "scores",
            )
        return (
            lookup_join(padded, scores, ["url"])
            .select(*positional_cols, "score")
            .toDF(*input_df.columns, "score")
        )

    def probability(self, score: Column) -> Column:
        """Map a score column to the calibrated probability that the URL should be rejected."""
        thresholds_met = F.filter(
            F.lit(list(self.steps)).cast("array<double>"),
            lambda threshold: threshold <= score,
        )
        return F.lit(list(self.levels))[F.size(thresholds_met)]


def fit_url_model(labelled: DataFrame, max_context: int = MAX_CONTEXT) -> UrlModel:
    """Fit a model on the ``url`` and ``is_rejected`` columns, ignoring rows with a null label.

    URLs are case-insensitive, a null URL is treated as empty, and duplicate rows are all counted. Calibration
    requires held-out URLs from both classes; without them, every URL gets probability 0.5.
    """
    urls = labelled.filter(F.isnotnull("is_rejected")).select("url", "is_rejected")
    is_held_out = F.pmod(F.xxhash64(F.lower("url")), F.lit(CALIBRATION_FOLDS)) == 0
    model = UrlModel(
        materialize(_count_ngrams(urls.filter(~is_held_out), max_context), "counts"),
        max_context,
    )

    # Smoothing bounds the scores, which also bounds the size of the rounded histogram collected to the driver.
    held_out = model.with_trial_scores(urls.filter(is_held_out), PRIORS)
    trials = held_out.select(
        "is_rejected", F.posexplode("score").alias("trial", "score")
    )
    score_counts = trials.groupBy("trial", F.round("score", 3)).agg(
        F.count_if("is_rejected"), F.count("*")
    )
    histograms = sorted(score_counts.collect())
    if (
        0
        < sum(rejected for *_, rejected, _ in histograms)
        < sum(count for *_, count in histograms)
    ):
        fits = {
            prior: _fit_isotonic_bins(
                [row[1:] for row in histograms if PRIORS[row.trial] == prior]
            )
            for prior in PRIORS
        }
        model.prior, pools = min(fits.items(), key=lambda fit: _squared_error(fit[1]))
        model.steps = tuple(
            (lower.highest + upper.lowest) / 2 for lower, upper in pairwise(pools)
        )
        model.levels = tuple(pool.rejected / pool.urls for pool in pools)
    return model


def _pad_url(url: Column, max_context: int) -> Column:
    return F.concat_ws("", F.lit(_START * max_context), F.lower(url), F.lit(_END))


def _count_ngrams(urls: DataFrame, max_context: int) -> DataFrame:
    full_ngrams = F.regexp_extract_all(
        _pad_url(F.col("url"), max_context),
        F.lit(f"(?s)(?=(.{{{max_context + 1}}}))."),
        1,
    )
    full_counts = (
        urls.select("is_rejected", F.explode(full_ngrams).alias("gram"))
        .groupBy("is_rejected", "gram")
        .count()
    )
    suffixes = F.array(
        *[F.right("gram", F.lit(length + 1)) for length in range(max_context + 1)]
    )
    exploded = full_counts.withColumn("gram", F.explode(suffixes))
    ngram_counts = exploded.groupBy("is_rejected", "gram").agg(
        F.sum("count").alias("seen")
    )

    def make_entry(
        ngram: Column, count: Column, context_count: Column, num_successors: int
    ) -> Column:
        fields = (
            count.alias("seen"),
            context_count.alias("followed"),
            F.lit(num_successors).alias("followers"),
        )
        return F.struct(ngram.alias("gram"), *fields)

    ngram = F.col("gram")
    count = F.col("seen")
    zero = F.lit(0).cast("long")
    entries = F.array(
        make_entry(ngram, count, zero, 0),
        make_entry(F.left(ngram, F.length(ngram) - 1), zero, count, 1),
    )
    sums = [F.sum(name).alias(name) for name in ("seen", "followed", "followers")]
    return (
        ngram_counts.select("is_rejected", F.inline(entries))
        .groupBy("is_rejected", "gram")
        .agg(*sums)
    )


def _score_blocks(
    urls: DataFrame, counts: DataFrame, ngram_size: int, priors: Sequence[float]
) -> DataFrame:
    """Compute one ``score`` per prior for each padded ``url``. N-gram lookups are deduplicated per ``block``."""

    def extract_ngrams(url: str) -> list[str]:
        return [
            url[start : start + ngram_size]
            for start in range(len(url) - ngram_size + 1)
        ]

    def build_lookup_keys(block: pa.Table) -> pa.Table:
        full_ngrams = {
            ngram for url in block["url"].to_pylist() for ngram in extract_ngrams(url)
        }
        suffixes = {
            ngram[start:] for ngram in full_ngrams for start in range(ngram_size)
        }
        ngrams = sorted(suffixes | {suffix[:-1] for suffix in suffixes})
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
        )

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        accepted = MarkovModel(block_counts, is_rejected=False)
        rejected = MarkovModel(block_counts, is_rejected=True)

        def score_with_prior(prior: float) -> list[float]:
            @cache
            def log_ratio(ngram: str) -> float:
                return math.log(
                    rejected.probability(ngram, prior)
                    / accepted.probability(ngram, prior)
                )

            return [
                sum(map(log_ratio, ngrams)) / len(ngrams)
                for ngrams in map(extract_ngrams, block["url"].to_pylist())
            ]

        scores = pa.array(zip(*map(score_with_prior, priors)), pa.list_(pa.float64()))
        return pa.table({"url": block["url"], "score": scores})

    lookup_keys = urls.groupBy("block").applyInArrow(
        build_lookup_keys, "block long, gram string"
    )
    matched_counts = lookup_join(
        lookup_keys, counts, ["gram"], "inner", spread_by=["block"]
    )
    cogrouped = urls.groupBy("block").cogroup(matched_counts.groupBy("block"))
    return cogrouped.applyInArrow(score_block, "url string, score array<double>")


def _fit_isotonic_bins(histogram: list[tuple[float, int, int]]) -> list["_Pool"]:
    """Merge adjacent score bins until the rejection rate is strictly increasing (pool adjacent violators)."""
    pools = []
    for score, rejected, count in histogram:
        pool = _Pool(score, score, rejected, count)
        while (
            pools and pools[-1].rejected * pool.urls >= pool.rejected * pools[-1].urls
        ):
            previous = pools.pop()
            pool = _Pool(
                previous.lowest,
                pool.highest,
                previous.rejected + pool.rejected,
                previous.urls + pool.urls,
            )
        pools.append(pool)
    return pools


def _squared_error(pools: list["_Pool"]) -> float:
    """Return the sum of squared errors between each URL's label and its pool's rejection rate."""
    return sum(
        pool.rejected * (pool.urls - pool.rejected) / pool.urls for pool in pools
    )


class _Pool(NamedTuple):
    lowest: float
    highest: float
    rejected: int
    urls: int
