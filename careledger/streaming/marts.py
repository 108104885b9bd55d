"""Run incremental tables as streaming jobs over their feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.incremental.batches import IncrementalTable
from careledger.operators.joins import union_tables
from careledger.sources.warehouse import Transaction
from careledger.streaming.sink import StreamJob


def to_stream_job(
    job: IncrementalTable,
    table_reader: Callable[[str], DataFrame],
    stream_reader: Callable[[str], DataFrame],
) -> StreamJob:
    """Build a streaming job that processes each feed file once on arrival, so no run rescans a feed's history."""

    def seed(txn: Transaction) -> None:
        job.start(txn, *map(table_reader, job.snapshots))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        job.apply(
            txn,
            *[
                batch_df.filter(F.isnotnull(feed)).select(f"{feed}.*")
                for feed in job.feeds
            ],
        )

    all_feeds = union_tables(
        *[stream_reader(feed).select(F.struct("*").alias(feed)) for feed in job.feeds]
    )
    return StreamJob(job.table, all_feeds, process_batch, seed)
