"""Readers for the raw tables in a data folder. Each table is ``NAME.parquet``: a single file or a folder of files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.sources.schemas import RAW_TABLES

# Approximate input size of each micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 64 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a raw table's current files with their size and modification time, without opening them."""
    files_df = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return files_df.select(
        F.lit(name).alias("table_name"), "path", "length", "modificationTime"
    )


def read_files(files_df: DataFrame, table_names: Sequence[str]) -> list[DataFrame]:
    """Read the given files, as listed by ``list_table_files``, into one DataFrame per named raw table."""
    table_paths = files_df.select("table_name", "path").collect()
    return [
        files_df.sparkSession.read.schema(RAW_TABLES[name]).parquet(
            *[path for table, path in table_paths if table == name]
        )
        for name in table_names
    ]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read a raw table as a stream that delivers each existing or new file once."""
    # The file source accepts a single file only if its path is a glob pattern, hence the braces.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(RAW_TABLES[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
