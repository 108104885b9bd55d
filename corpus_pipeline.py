"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes a session, the previous stage's output, and the data directory. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir``, so losing an executor does not recompute earlier stages.
Every stage reads untruncated texts, preserves extra columns of any name, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from careledger.llm.decontamination import decontaminate
from careledger.llm.mixing import mix_sources, plan_mix, assign_round_robin_weights
from careledger.llm.near_duplicates import drop_near_duplicates
from careledger.llm.quality import drop_low_quality, build_quality_rules
from careledger.llm.queries import SHARDS, SOURCE_WEIGHTS
from careledger.llm.sharding import assign_shards
from careledger.llm.tables import read_benchmark, read_documents, read_labels
from careledger.runtime.scratch import materialize, create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs, build_quality_rules(docs, read_labels(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles).

    Keeps the lowest ID (nulls last) and one copy of duplicate rows. Texts with no words are unclustered and all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of the word count.

    A null source sorts last. Null and empty texts count as zero words. Rows with the same ID share a random draw.
    """
    return mix_sources(
        docs, plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, overwriting existing columns with those names.

    Rows with the same ID (including null) get consecutive slots in one shard. The text does not affect assignment.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each checkpoint is deleted once the next one is written."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_dir:
            scratch_dir = create_scratch_folder(spark, "corpus")
            docs = materialize(stage(spark, docs, sf_dir), name, scratch_dir)
    return docs
