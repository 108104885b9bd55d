"""Readers for the corpus tables in a data directory. Each table is a file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from careledger.runtime.folders import Folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents, with at least the columns ``doc_id``, ``text`` and ``source``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read ``toxic`` labels for a subset of documents, keyed by ``doc_id``. Return None if the table is missing."""
    if not Folder(spark, data_dir).holds("labels.parquet"):
        return None
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages, with columns ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training, with columns ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")
