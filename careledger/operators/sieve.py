"""Bloom filter pre-filtering that lets rows with no possible match skip a join.

The other side's keys are hashed into a blocked Bloom filter: a table of at most ``WORDS`` 64-bit words,
small enough to broadcast regardless of key count. It rejects 97% of non-matching keys at 16 million
keys. With far more keys it saturates and passes every row, leaving all the work to the downstream exact join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 2**21
BITS_PER_KEY = 3


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose ``key`` may occur in ``build_df`` and rows whose key definitely does not."""
    word_index, mask = map(F.expr, _word_and_mask(key))
    bloom_filter = build_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    joined = probe_df.join(
        F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left"
    )
    might_match = F.col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def split_by_bloom_filter_sql(
    probe_table: str, build_table: str, key: str
) -> tuple[str, str]:
    """Return both outputs of ``split_by_bloom_filter`` as SQL queries over named tables, for use in a view."""
    word_index, mask = _word_and_mask(key)
    bloom_filter_sql = f"SELECT {word_index} AS sieve_word, bit_or({mask}) AS sieve_bits FROM {build_table} GROUP BY {word_index}"
    join_sql = f"SELECT /*+ BROADCAST(sieve) */ sifted.* FROM {probe_table} AS sifted LEFT JOIN ({bloom_filter_sql}) AS sieve"
    might_match = f"(sieve_bits & {mask}) <=> {mask}"
    return tuple(
        f"{join_sql} ON {word_index} = sieve_word WHERE {predicate}"
        for predicate in (might_match, f"NOT ({might_match})")
    )


def _word_and_mask(key: str) -> tuple[str, str]:
    key_hash = f"xxhash64(`{key}`)"
    bits = [
        f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * bit}) & 63))"
        for bit in range(BITS_PER_KEY)
    ]
    return f"pmod({key_hash}, {WORDS})", f"({' | '.join(bits)})"
