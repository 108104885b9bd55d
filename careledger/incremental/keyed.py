"""Merge-on-read upserts for large tables, built from plain Spark tables and a view."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.operators.sieve import split_by_bloom_filter, split_by_bloom_filter_sql
from careledger.sources.warehouse import Snapshot, Transaction

ROW_KEY = "row_key"

# Compact the change tables into the base table once they exceed this fraction of its size in bytes.
FOLD_SHARE = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A view that merges ``NAME_base`` (bucketed by key) with ``NAME_changed`` (current rows of changed keys).

    If keys can be deleted, ``NAME_changed_keys`` tracks all changed keys. A batch rewrites only these
    small change tables, and neither the view nor a lookup shuffles or sorts the base table.
    """

    name: str
    key: str
    """A SQL expression with nearly unique values. Rows with a null key are never looked up or replaced."""
    key_only_columns: tuple[str, ...] = ()
    """Columns used to compute the key but excluded from the table."""
    bucketed: bool = True
    """If false, the base table is not shuffled on write or compaction. Instead, each read uses a Bloom filter
    to find rows that may have a changed or requested key and shuffles only those."""

    def fill(self, txn: Transaction, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._replace_base(txn, self._keyed(df))

    def lookup(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, a single-column DataFrame."""
        lookup_keys = _as_row_keys(keys)
        base = snapshot.read(self._base)
        if not self.bucketed:
            base, _ = split_by_bloom_filter(base, lookup_keys, ROW_KEY)
        if not snapshot.holds(self._changed):
            return _filter_by_keys(base, lookup_keys).drop(ROW_KEY)
        unchanged_keys = _filter_by_keys(
            lookup_keys, snapshot.read(self._listing(snapshot)), "left_anti"
        )
        return (
            _filter_by_keys(base, unchanged_keys)
            .unionByName(_filter_by_keys(snapshot.read(self._changed), lookup_keys))
            .drop(ROW_KEY)
        )

    def upsert(
        self, txn: Transaction, df: DataFrame, clear: DataFrame | None = None
    ) -> DataFrame:
        """Replace all stored rows whose key is in ``df`` and return the new rows for use within the transaction.

        Existing rows for the keys in ``clear``, a single-column DataFrame, are deleted even without a replacement.
        """
        if not txn.holds(self.name):
            self.fill(txn, df)
            return txn.read(self.name)
        batch = txn.keep(self._keyed(df).to(txn.tables[self._base].columns))
        changed_rows = batch
        changed_keys = batch.select(ROW_KEY)
        if clear is not None:
            changed_keys = changed_keys.union(_as_row_keys(clear))
        if txn.holds(self._changed):
            changed_rows = batch.unionByName(
                self._without(txn.read(self._changed), changed_keys)
            )
            changed_keys = changed_keys.union(
                txn.read(self._listing(txn)).select(ROW_KEY)
            )
        change_tables = {self._changed: changed_rows}
        if clear is not None or txn.holds(self._changed_keys):
            change_tables[self._changed_keys] = changed_keys.distinct()
        txn.replace_all(change_tables)
        self._define_view(txn)
        if sum(map(txn.size, change_tables)) > FOLD_SHARE * txn.size(self._base):
            self.fold(txn)
        return batch.drop(ROW_KEY)

    def fold(self, txn: Transaction) -> None:
        """Compact the changes into the base table and drop the change tables."""
        if txn.holds(self._changed):
            unchanged_rows = self._without(
                txn.read(self._base), txn.read(self._listing(txn))
            )
            self._replace_base(txn, txn.read(self._changed).unionByName(unchanged_rows))

    def has_buckets(self, snapshot: Snapshot) -> bool:
        """Return whether the stored base table is bucketed."""
        return bool(snapshot.tables[self._base].buckets)

    @property
    def _base(self) -> str:
        return f"{self.name}_base"

    @property
    def _changed(self) -> str:
        return f"{self.name}_changed"

    @property
    def _changed_keys(self) -> str:
        return f"{self.name}_changed_keys"

    def _listing(self, snapshot: Snapshot) -> str:
        return (
            self._changed_keys if snapshot.holds(self._changed_keys) else self._changed
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        # Null keys fall back to a row hash, which never matches a lookup and spreads the rows across buckets.
        row_key = F.coalesce(
            _encode_row_key(F.expr(self.key)), F.xxhash64(*df.columns).cast("string")
        )
        return df.withColumn(ROW_KEY, row_key).drop(*self.key_only_columns)

    def _without(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        if self.bucketed:
            return _filter_by_keys(df, keys, "left_anti")
        candidates, non_candidates = split_by_bloom_filter(df, keys, ROW_KEY)
        return non_candidates.unionByName(
            _filter_by_keys(candidates, keys.select(ROW_KEY).distinct(), "left_anti")
        )

    def _replace_base(self, txn: Transaction, df: DataFrame) -> None:
        if self.bucketed:
            txn.replace_bucketed(self._base, df, ROW_KEY)
        else:
            txn.replace(self._base, df)
        for name in (self._changed, self._changed_keys):
            txn.tables.pop(name, None)
        self._define_view(txn)

    def _define_view(self, txn: Transaction) -> None:
        select_list = ", ".join(
            f"`{name}`"
            for name in txn.tables[self._base].columns.names
            if name != ROW_KEY
        )
        query = f"SELECT {select_list} FROM {{{self._base}}}"
        if txn.holds(self._changed):
            candidates, changed_keys, union_sources = (
                f"{{{self._base}}}",
                f"{{{self._listing(txn)}}}",
                [f"{{{self._changed}}}"],
            )
            if not self.bucketed:
                candidates, non_candidates = (
                    f"({subquery})"
                    for subquery in split_by_bloom_filter_sql(
                        candidates, changed_keys, ROW_KEY
                    )
                )
                union_sources.append(non_candidates)
            unchanged_query = f"""
                SELECT /*+ SHUFFLE_HASH(changed) */ {select_list}
                FROM {candidates} LEFT ANTI JOIN {changed_keys} AS changed USING ({ROW_KEY})
            """
            query = " UNION ALL ".join(
                [
                    unchanged_query,
                    *[
                        f"SELECT {select_list} FROM {source}"
                        for source in union_sources
                    ],
                ]
            )
        txn.define_view(self.name, query)


def _encode_row_key(key: Column) -> Column:
    return F.concat(F.lit("="), key)


def _as_row_keys(keys: DataFrame) -> DataFrame:
    return (
        keys.toDF("key")
        .select(_encode_row_key(F.col("key")).alias(ROW_KEY))
        .dropna()
        .distinct()
    )


def _filter_by_keys(
    df: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return df.join(keys.select(ROW_KEY).hint("shuffle_hash"), ROW_KEY, how).select(
        *df.columns
    )
