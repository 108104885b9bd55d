"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from careledger.runtime.scratch import cached, materialize, create_scratch_folder
from careledger.runtime.session import ROCKSDB_STATE_SETTINGS, unless_set
from careledger.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the warehouse tables.

    The batch ID is committed in the same transaction as the batch's rows. When Spark replays a batch after a
    restart, the ID shows whether it has already been committed.
    """

    table: str
    """The job's main table. Also used as the name of the checkpoint, which is stored in the warehouse."""
    stream: DataFrame
    apply: Callable[[Transaction, DataFrame], object]
    seed: Callable[[Transaction], object] | None = None
    """Initializes the tables before the first batch."""
    output_mode: str = "append"
    """For stateful aggregations, "update" emits only the changed groups and "complete" emits all groups."""

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. "1 minute"), or if omitted, process all available input and stop.

        State is stored in RocksDB unless the session configures another state store.
        """
        if self.seed and not warehouse.holds(self.table):
            with warehouse.transaction() as txn:
                self.seed(txn)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch, batch_id: self._commit(warehouse, batch, batch_id)
            )
            .option(
                "checkpointLocation", f"{warehouse.root.path}/_checkpoints/{self.table}"
            )
            .trigger(**trigger)
        )
        with unless_set(self.stream.sparkSession, ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process all input that has arrived since the last run, and return the main table."""
        self.start(warehouse).awaitTermination()
        if not warehouse.holds(self.table):
            with warehouse.transaction() as txn:
                self.apply(
                    txn,
                    self.stream.sparkSession.createDataFrame([], self.stream.schema),
                )
        warehouse.publish_names()
        return warehouse.read(self.table)

    def _commit(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        # Evaluate a stateful batch exactly once, even if already committed: Spark saves its state during evaluation.
        with (
            _materialize_batch(batch, warehouse.root.spark)
            if self.output_mode == "update"
            else nullcontext(batch)
        ) as df:
            if (
                self.output_mode == "complete"
                or batch_id > warehouse.snapshot().bookmarks.get(self.table, -1)
            ):
                with warehouse.transaction() as txn:
                    self.apply(txn, df)
                    txn.bookmarks[self.table] = batch_id


@contextmanager
def _materialize_batch(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize a stateful batch to a small number of scratch files.

    Caching alone is not enough: a plan that uses the batch twice misses the cache and updates the state again.
    """
    with create_scratch_folder(spark, "batch") as scratch_dir:
        with cached(batch) as cached_df:
            materialized_df = materialize(cached_df, "changed-groups", scratch_dir)
        yield materialized_df
