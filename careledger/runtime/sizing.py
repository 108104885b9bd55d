"""Size estimates and shuffle partition counts, used to decide on skew handling and partitioning."""

from pyspark.sql import DataFrame, SparkSession


def is_broadcastable(df: DataFrame) -> bool:
    """Tell whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark is prepared to hold that much in every task, so there is no point in splitting it. No job
    runs for the answer. With the threshold at -1 nothing is small.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, which is assumed to be tuned to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
