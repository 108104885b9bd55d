"""Equi-joins that handle skew by salting hot keys.

A catch-all order id or the null key can account for a third of a table. Adaptive query execution splits
skewed partitions only in some plans: not in a full join, not on the right of a left join, and not
when the other side comes directly from an aggregate on the same key. These joins instead distribute a
hot key's rows across salt buckets and replicate the matching rows on the other side to every bucket.

Hot keys are detected by sampling, which affects only partitioning, never the join result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.runtime.sizing import is_broadcastable, get_shuffle_partitions

SAMPLE_FRACTION = 0.02

# Keep salt buckets smaller than an average shuffle partition, since several can hash to the same one.
SALT_BUCKETS_PER_PARTITION = 4
MIN_PIECE_ROWS = 500


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that need multiple salt buckets, with the bucket count in ``pieces``, or None if none do.

    There cannot be more hot keys than buckets, so the result size is bounded by the number of shuffle
    partitions regardless of table size.
    """
    if is_broadcastable(df):
        return None
    sampled = df.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys)
    return find_hot_keys_from_counts(
        sampled.agg((F.count("*") / SAMPLE_FRACTION).alias("_rows")), keys, "_rows"
    )


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame | None:
    """Find hot keys as in ``find_hot_keys``, using the precomputed row counts per key in ``count_col``."""
    spark = counts.sparkSession
    total_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    bucket_size = F.greatest(
        counts.agg(F.sum(count_col)).scalar() / total_buckets, F.lit(MIN_PIECE_ROWS)
    )
    num_buckets = F.ceil(F.col(count_col) / bucket_size).cast("int").alias("pieces")
    hot_keys = counts.select(*keys, num_buckets).filter(F.col("pieces") > 1).toArrow()
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    Salting is skipped if Spark will broadcast the lookup. See ``salted_join`` for the other arguments.
    """
    is_broadcast = how != "full" and is_broadcastable(lookup)
    return salted_join(
        facts,
        lookup,
        keys,
        how,
        None if is_broadcast else find_hot_keys(facts, keys),
        spread_by=spread_by,
    )


def null_safe_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run ``lookup_join`` on a struct of the keys so that nulls match. Full joins are not supported."""
    join_key = F.struct(*keys).alias("_key")
    value_cols = [name for name in lookup.columns if name not in keys]
    return lookup_join(
        facts.select(join_key, "*"),
        lookup.select(join_key, *value_cols),
        ["_key"],
        how,
        spread_by,
    ).drop("_key")


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Keep rows whose keys, including null, occur in ``keys_df``. A small key set avoids shuffling ``df``."""
    return null_safe_lookup(
        df, keys_df.select(*keys).distinct(), keys, "left_semi", spread_by
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_left: DataFrame | None = None,
    hot_right: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``left.join(right, keys, how)``, salting the keys from ``find_hot_keys`` on either or both sides.

    ``how`` is inner, left or full; without ``hot_right``, also left_semi or left_anti. The salt is derived
    from the input partition id and, on the left, the ``spread_by`` columns. Unlike a random salt,
    it is stable across task retries.
    """
    supported = (
        "inner",
        "left",
        "full",
        *(("left_semi", "left_anti") if hot_right is None else ()),
    )
    if how not in supported:
        raise ValueError(
            f"A salted join of these tables can be {', '.join(supported)}, but not {how}"
        )
    salt_cols = []
    if hot_left is not None:
        left = _add_salt(left, hot_left, "_left", spread_by)
        right = _replicate_per_salt(right, hot_left, "_left")
        salt_cols.append("_left")
    if hot_right is not None:
        left = _replicate_per_salt(left, hot_right, "_right")
        right = _add_salt(right, hot_right, "_right", ())
        salt_cols.append("_right")

    joined = left.join(right, [*keys, *salt_cols], how)
    for salt_col in salt_cols:
        if how == "full" or (how, salt_col) == ("left", "_right"):
            # A replicated row matches in at least one bucket, so drop its spurious unmatched replicas.
            joined = joined.filter(
                F.isnull(f"{salt_col}_copies") | F.isnotnull(f"{salt_col}_pieces")
            )
        joined = joined.drop(salt_col, f"{salt_col}_pieces", f"{salt_col}_copies")
    return joined


def salted_join_chain(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    key: str,
    hot_keys: DataFrame | None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``df``, salted on its ``hot_keys``, to the left join of ``lookups`` that have few rows per key.

    All tables are salted before the first join, so each is shuffled once and no join result is reshuffled.
    """
    keys = [key]
    if hot_keys is not None:
        df, keys = _add_salt(df, hot_keys, "_salt", spread_by).drop("_salt_pieces"), [
            key,
            "_salt",
        ]
        lookups = [
            _replicate_per_salt(lookup, hot_keys, "_salt").drop("_salt_copies")
            for lookup in lookups
        ]
    return df.join(
        reduce(lambda left, right: left.join(right, keys, "left"), lookups),
        keys,
        "left",
    ).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe key equality without salting. Supports inner, left, left_semi and left_anti."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    Aggregating the result by a shared key can replace a join, with hot keys partially aggregated before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, salt_col: str, spread_by: Sequence[str]
) -> DataFrame:
    """Assign each hot-key row to one of its key's salt buckets, and all other rows to bucket 0."""
    keys = hot_keys.columns[:-1]
    num_buckets_col = f"{salt_col}_pieces"
    joined = null_safe_join(
        df, F.broadcast(hot_keys.toDF(*keys, num_buckets_col)), keys, "left"
    )
    return joined.withColumn(
        salt_col,
        F.pmod(
            F.hash(F.spark_partition_id(), *spread_by),
            F.coalesce(num_buckets_col, F.lit(1)),
        ),
    )


def _replicate_per_salt(df: DataFrame, hot_keys: DataFrame, salt_col: str) -> DataFrame:
    """Replicate each hot-key row once per salt bucket. Null keys never match, so they are not replicated."""
    keys = hot_keys.columns[:-1]
    num_replicas_col = f"{salt_col}_copies"
    joined = df.join(F.broadcast(hot_keys.toDF(*keys, num_replicas_col)), keys, "left")
    return joined.withColumn(
        salt_col,
        F.explode(F.sequence(F.lit(0), F.coalesce(num_replicas_col, F.lit(1)) - 1)),
    )
