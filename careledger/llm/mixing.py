"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its token target divided by its total tokens. Each document is emitted floor(rate)
times, plus once more with probability equal to the fractional part of the rate. Sampling is hash-based, so it is
deterministic across reruns and task retries. Sources are never collected to the driver, so there can be many.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import packed, text_or_empty, word_count
from careledger.operators.joins import null_safe_join, null_safe_lookup
from careledger.operators.ordered import running_total, with_running_in_ranges
from careledger.runtime.scratch import materialize, create_scratch_folder

MAX_REPEATS = 3.0
NUM_SEEDS = 16

PLAN_COLUMNS = ("source_size", "target", "rate")


def draw_key() -> Column:
    """Return the default sampling key: a hash of ``doc_id``, or of ``text`` if the id is null."""
    return (
        F.when(F.isnull("doc_id"), F.xxhash64("text"))
        .otherwise(F.xxhash64("doc_id"))
        .alias("draw_key")
    )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order of name, nulls last."""
    sources = materialize(
        docs.select("source", F.isnull("source").alias("is_unnamed")).distinct(),
        "sources",
    )
    ranked = with_running_in_ranges(
        sources, [], ["is_unnamed", "source"], rank=running_total(F.lit(1))
    )
    return ranked.select(
        "source",
        F.lit(list(weights))[((F.col("rank") - 1) % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    key: Column | None = None,
    budget: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seeds: int = NUM_SEEDS,
) -> DataFrame:
    """Build a sampling plan with the ``source_size``, ``target``, ``rate`` and ``seed`` of each ``source``.

    ``size`` is a document's token count and defaults to its word count; null counts as 0. The token budget,
    ``budget`` times the corpus total, is allocated in proportion to each source's ``weight`` in ``weights``. Targets
    are capped at ``max_repeats`` times the source size, and the excess is redistributed by weight. Null is treated as
    a regular source. A source with no weight or no tokens gets rate 0, and multiple weights for a source are summed.

    A single sample can be far from a small source's target, so ``seeds`` seeds are tried and each source uses the one
    with the smallest error, breaking ties by lowest seed. Empty input returns an empty plan.
    """
    if budget < 0 or max_repeats <= 0 or seeds < 1:
        raise ValueError(
            "A mix needs a budget of 0 or more, positive repeats and at least one seed"
        )
    size = (
        word_count(text_or_empty())
        if size is None
        else F.coalesce(size, F.lit(0)).cast("long")
    )
    with create_scratch_folder(docs.sparkSession, "mix") as scratch:
        sizes = materialize(
            docs.select(
                "source", _resolve_sampling_key(key).alias("key"), size.alias("size")
            ),
            "sizes",
            scratch,
        )
        source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        weighted_sources = null_safe_join(
            source_sizes, source_weights, ["source"], "left"
        )
        weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        sources = materialize(
            weighted_sources.withColumn("weight", weight), "sources", scratch
        )

        token_cap = F.col("source_size") * float(max_repeats)
        target = F.least(
            token_cap,
            F.col("weight") * _solve_tokens_per_weight(sources, budget, token_cap),
        )
        rate = F.least(
            F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
            F.lit(float(max_repeats)),
        )
        rates = sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )
        return materialize(_select_best_seed(sizes, rates, seeds), "plan")


def count_copies(
    docs: DataFrame, plan: DataFrame, key: Column | None = None
) -> DataFrame:
    """Add ``copies``, the number of times each document is sampled, and the ``PLAN_COLUMNS`` of its source.

    ``key`` must match the key used to build the plan. Within a source, rows with the same key, such as duplicates,
    get the same count. Null and empty texts are sampled normally, and long texts are never truncated. Sources missing
    from the plan get zero copies. Empty input returns an empty result. Existing output columns are overwritten.
    """
    keyed = packed(
        docs,
        (*PLAN_COLUMNS, "copies"),
        source=F.col("source"),
        key=_resolve_sampling_key(key),
    )
    with_plan = null_safe_lookup(keyed, plan, ["source"], spread_by=["key"])
    copies = F.coalesce(_copies(F.col("seed")), F.lit(0)).cast("int")
    return with_plan.select("row.*", *PLAN_COLUMNS, copies.alias("copies"))


def mix_sources(
    docs: DataFrame, plan: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return the mixed corpus, with each row repeated according to ``count_copies`` and its columns unchanged."""
    keyed = packed(docs, (), source=F.col("source"), key=_resolve_sampling_key(key))
    with_plan = null_safe_lookup(keyed, plan, ["source"], "inner", spread_by=["key"])
    return with_plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("seed"))))
    ).select("row.*")


def _solve_tokens_per_weight(
    sources: DataFrame, budget: float, token_cap: Column
) -> float:
    """Solve for tokens per unit of weight by water-filling, iterating until no more sources reach their cap.

    Each iteration runs one aggregation and caps every source over its limit, so it converges in a few iterations.
    """
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = token_cap <= F.col("weight") * tokens_per_weight
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, token_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return tokens_per_weight
        tokens_per_weight = max(
            tokens_per_weight, (budget * total_tokens - capped_tokens) / uncapped_weight
        )
        prev_n_capped = n_capped


def _select_best_seed(sizes: DataFrame, rates: DataFrame, seeds: int) -> DataFrame:
    def score_seed(seed: int) -> Column:
        sampled_tokens = F.sum(F.col("size") * _copies(F.lit(seed)))
        return F.struct(
            F.abs(sampled_tokens - F.col("target")).alias("miss"),
            F.lit(seed).alias("seed"),
        )

    by_source = null_safe_lookup(
        sizes, rates, ["source"], "inner", spread_by=["key"]
    ).groupBy("source", *PLAN_COLUMNS)
    return by_source.agg(
        F.array_min(F.array(*map(score_seed, range(seeds)))).seed.alias("seed")
    )


def _resolve_sampling_key(key: Column | None) -> Column:
    return draw_key() if key is None else key


def _copies(seed: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64("key", seed), 11) / float(2**53)
    base_copies = F.floor("rate")
    return (base_copies + (uniform < F.col("rate") - base_copies).cast("int")).cast(
        "int"
    )
