"""Sharding by jump consistent hashing.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard depends
only on its key and the shard count, so no lookup table is needed. Growing from n to n + 1 shards moves
about 1 / (n + 1) of the rows, all into the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm.columns import let, packed
from careledger.operators.joins import find_hot_keys_from_counts
from careledger.operators.ordered import running_total, with_running_values
from careledger.runtime.scratch import materialize
from careledger.runtime.sizing import get_shuffle_partitions

# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

# A key takes about ln(num_shards) jumps. Even with 2^31 shards, the probability of exceeding this is below 2^-100.
MAX_JUMPS = 100

# Slots are numbered per hash range within a shard. Using this many ranges per shuffle partition balances the load.
RANGES_PER_PARTITION = 16

ROWS_PER_FILE = 50_000

_LOW_32_BITS_MASK = 2**32 - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a bucket from 0 to ``num_shards`` - 1 using jump consistent hashing."""
    if not 1 <= num_shards < 2**31:
        raise ValueError(
            f"There must be between 1 and 2^31 - 1 shards, not {num_shards}"
        )

    def make_acc(state: Column, shard: Column, next_shard: Column) -> Column:
        return F.struct(
            state.alias("state"),
            shard.cast("long").alias("shard"),
            next_shard.cast("long").alias("next"),
        )

    def jump(acc: Column) -> Column:
        def advance(state: Column) -> Column:
            return make_acc(
                state,
                acc.next,
                (acc.next + 1) * (float(2**31) / (F.shiftrightunsigned(state, 33) + 1)),
            )

        return F.when(
            acc.next < num_shards, let(_next_lcg_state(acc.state), advance)
        ).otherwise(acc)

    steps = F.sequence(F.lit(1), F.lit(min(num_shards, MAX_JUMPS)))
    return F.aggregate(
        steps, make_acc(key.cast("long"), F.lit(0), F.lit(0)), lambda acc, _: jump(acc)
    ).shard.cast("int")


def compute_shard_id(key: Column, num_shards: int) -> Column:
    """Return the shard id for a key of any type. Null is treated as a regular key."""
    return jump_hash(F.xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", then_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within that shard.

    Slots are ordered by a hash of the key. This shuffles each shard for training independently of input partitioning,
    and lets it be split into evenly sized hash ranges that are numbered in parallel. Ranges skewed by a hot key are
    split further. Rows sharing a key, including null, get consecutive slots in one shard, ordered by the ``then_by``
    columns. Text is passed through without inspection, whether null, empty or long. Empty input returns an empty
    DataFrame. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    ranges_per_shard = -(
        -RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession) // num_shards
    )
    hashed = packed(
        df,
        ("shard", "slot"),
        shard=compute_shard_id(F.col(key), num_shards),
        place=F.xxhash64(F.lit("slot"), key),
        tie_break=F.struct(key, *then_by),
    ).withColumn("stretch", F.shiftright("place", 64 - ranges_per_shard.bit_length()))

    # One row per hash range, so this table is bounded by the shard and partition counts regardless of input size.
    range_keys = ["shard", "stretch"]
    shard_window = Window.partitionBy("shard").orderBy("stretch")
    range_counts = materialize(hashed.groupBy(*range_keys).count(), "stretches")
    offsets = range_counts.select(
        *range_keys, (F.sum("count").over(shard_window) - F.col("count")).alias("start")
    )

    hot_keys = find_hot_keys_from_counts(range_counts, range_keys, "count")
    numbered = with_running_values(
        hashed,
        range_keys,
        ["place", "tie_break"],
        hot_keys,
        number=running_total(F.lit(1)),
    )
    slot = (F.col("start") + F.col("number") - 1).alias("slot")
    return numbered.join(F.broadcast(offsets), range_keys, "left").select(
        "row.*", "shard", slot
    )


def write_shards(
    assigned: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of ``assign_shards`` to a new directory, so a data loader can stream a shard or seek to a slot.

    Each ``shard=S/first_slot=N`` partition holds one Parquet file of ``rows_per_file`` rows, sorted by slot from N.
    Only a shard's last file may be shorter. Files are written in parallel rather than one task per shard. Nulls and
    duplicates are written unchanged, and empty shards get no directory. An existing ``first_slot`` is overwritten.
    """
    if rows_per_file < 1:
        raise ValueError(f"A file takes at least one row, not {rows_per_file}")
    partition_cols = ["shard", "first_slot"]
    with_first_slot = assigned.withColumn(
        "first_slot", F.col("slot") - F.col("slot") % rows_per_file
    )
    sorted_df = with_first_slot.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        *partition_cols
    ).parquet(path)


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their old ``shard`` and new ``grown_shard``."""
    assigned = df.withColumns(
        {
            "shard": compute_shard_id(F.col(key), num_shards),
            "grown_shard": compute_shard_id(F.col(key), new_num_shards),
        }
    )
    return assigned.filter(F.col("shard") != F.col("grown_shard"))


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * LCG_MULTIPLIER + 1`` modulo 2^64, in 32-bit halves to avoid Spark integer overflow errors."""
    factor_high, factor_low = divmod(LCG_MULTIPLIER + 2**31, 2**32)
    factor_low -= 2**31
    high = F.shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_BITS_MASK)
    result_low = low * factor_low + 1
    result_high = (
        F.shiftright(result_low, 32)
        + (high * factor_low).bitwiseAND(_LOW_32_BITS_MASK)
        + low * factor_high
    )
    return F.shiftleft(result_high, 32).bitwiseOR(
        result_low.bitwiseAND(_LOW_32_BITS_MASK)
    )
