"""Locate and read the source systems' CSV exports and load them into tables.

Spark's CSV reader silently repairs bad quoting and rounds amounts, which would turn a malformed
line into incorrect data. Files are therefore read line by line. Lines that violate the export format are
quarantined with a reason, and the rest are parsed as CSV using the entity's declared schema.
"""

from collections.abc import Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from careledger.operators.joins import lookup_join
from careledger.runtime.folders import Folder, TemporaryFolder
from careledger.runtime.scratch import create_scratch_folder
from careledger.sources.export_format import (
    ACCEPTED,
    CSV_OPTIONS,
    SKIPPED,
    LINE_STATUSES,
    rejection_reason,
    header_line,
    is_valid_line,
    record,
    verdict,
)
from careledger.sources.raw import MICRO_BATCH_BYTES, read_table
from careledger.sources.schemas import ENTITIES
from careledger.sources.stored import NULL_PARTITION
from careledger.sources.warehouse import Transaction


def read_raw_csv(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read CSV files that are assumed to be valid. The first malformed record fails the job."""
    reader = spark.read.schema(ENTITIES[entity]).options(**CSV_OPTIONS)
    return reader.csv(path, header=True, mode="FAILFAST", enforceSchema=False)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files that ``read_raw_csv`` or a spreadsheet can read."""
    df.write.options(**CSV_OPTIONS).csv(
        path, header=True, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )


def resolve_export_folder(
    spark: SparkSession, data_dir: str, entity: str, landing: Folder | None = None
) -> str:
    """Return the path of the folder containing an entity's export files.

    Uses the ``ENTITY_csv`` subfolder of ``data_dir`` if it exists. Otherwise, the files are restored from
    the raw table of the same name, which archives them line by line. They are written under ``landing`` if given.
    """
    name = f"{entity}_csv"
    if Folder(spark, data_dir).holds(name):
        return f"{data_dir}/{name}"
    return restore_exports(
        read_table(spark, data_dir, name), landing and landing / name
    )


def restore_exports(archive: DataFrame, landing: Folder | None = None) -> str:
    """Restore files from an archive of ``file_name`` and ``line`` rows and return their folder (scratch by default).

    Each export becomes a ``file_name=NAME`` partition of part files, so large exports are written in parallel.
    Names are percent-encoded because some file systems restrict characters. Publishing is atomic per export
    and idempotent: exports already in ``landing`` are skipped, so a stream does not reprocess them.
    """
    spark = archive.sparkSession
    landing = landing or create_scratch_folder(spark, "exports")
    # Readers strip a byte-order mark at the start of a part file, so prepend an empty line to preserve it.
    line = F.when(
        F.col("line").startswith("\ufeff"), F.concat(F.lit("\n"), "line")
    ).otherwise(F.col("line"))
    lines = archive.select(
        F.url_encode("file_name").alias("file_name"), line.alias("line")
    )
    if existing_names := [
        name.removeprefix("file_name=") for name in landing.names("file_name=*")
    ]:
        existing_files = pa.table(
            {
                "file_name": [
                    "" if name == NULL_PARTITION else unquote(name)
                    for name in existing_names
                ]
            }
        )
        lines = lookup_join(
            lines, spark.createDataFrame(existing_files), ["file_name"], "left_anti"
        )
    with TemporaryFolder(landing, "_restoring") as staging:
        lines.write.partitionBy("file_name").text(
            f"{staging.path}/files", lineSep="\r\n"
        )
        for name in (staging / "files").names("file_name=*"):
            landing.publish(f"{staging.name}/files/{name}", name)
    return landing.path


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of exports, as plain files or partitions, into ``file_name`` and ``line`` rows."""
    return _lines(spark.read, Folder(spark, folder))


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream the same rows as ``read_lines``, processing each file once on arrival."""
    return _lines(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes),
        Folder(spark, folder),
    )


def parse_valid_lines(
    lines: DataFrame, entity: str, passthrough_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Parse each valid line into a typed row, with ``passthrough_columns`` before the parsed fields."""
    line = F.col("line")
    parsed = lines.filter(is_valid_line(line, entity)).select(
        *passthrough_columns, record(line, entity).alias("record")
    )
    return parsed.select(*passthrough_columns, "record.*")


def get_rejected_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Return malformed lines with their file name and rejection reason."""
    line = F.col("line")
    invalid_lines = lines.filter(~is_valid_line(line, entity)).select(
        "file_name", rejection_reason(line, entity).alias("reason"), line
    )
    return invalid_lines.filter(F.col("reason") != SKIPPED)


def load_exports(
    transaction: Transaction, lines_by_entity: Mapping[str, DataFrame]
) -> None:
    """Replace each entity's typed table with its valid records and ``ENTITY_quarantine`` with its malformed lines.

    Each line is read and validated once into ``ENTITY_lines``. Both outputs are views over that table.
    """
    transaction.replace_all(
        {
            f"{entity}_lines": _parse_and_validate(lines, entity)
            for entity, lines in lines_by_entity.items()
        }
    )
    for entity in lines_by_entity:
        from_where_sql = f"FROM {{{entity}_lines}} WHERE reason"
        transaction.define_view(
            entity,
            f"SELECT {', '.join(ENTITIES[entity].names)} {from_where_sql} IS NULL",
        )
        transaction.define_view(
            f"{entity}_quarantine",
            f"SELECT file_name, reason, line {from_where_sql} <> '{SKIPPED}'",
        )


def audit_archive(archive: DataFrame, entity: str) -> DataFrame:
    """Check that line 1 of each archived file is the expected header, and count its lines by validation status."""
    is_header = (F.col("line_no") == 1) & (F.col("line") == header_line(entity))
    return (
        archive.withColumn("verdict", verdict(F.col("line"), entity))
        .groupBy(F.lit(entity).alias("entity"), "file_name")
        .agg(
            F.bool_or(is_header).alias("header_ok"),
            F.count("*").alias("line_count"),
            *[
                F.count_if(F.col("verdict") == status).alias(f"{status}_lines")
                for status in LINE_STATUSES
            ],
        )
    )


def _parse_and_validate(lines: DataFrame, entity: str) -> DataFrame:
    """Parse valid lines into fields, and keep the raw line and rejection reason for the rest."""
    line = F.col("line")
    is_accepted = F.col("verdict") == ACCEPTED
    return (
        lines.withColumn("verdict", verdict(line, entity))
        .select(
            "file_name",
            F.when(~is_accepted, F.col("verdict")).alias("reason"),
            F.when(~is_accepted, line).alias("line"),
            F.when(is_accepted, record(line, entity)).alias("record"),
        )
        .select("file_name", "reason", "line", "record.*")
    )


def _lines(reader: DataFrameReader | DataStreamReader, folder: Folder) -> DataFrame:
    if folder.holds("file_name=*"):
        schema = "line string, file_name string"
        encoded_name = F.coalesce("file_name", F.lit(""))
    else:
        # File metadata is URI-encoded, where "+" is literal. Escape it so url_decode does not turn it into a space.
        schema = "line string"
        encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    line = F.col("line")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    lines = reader.schema(schema).text(folder.path, lineSep="\n")
    return lines.select(
        F.url_decode(encoded_name).alias("file_name"), line_without_cr.alias("line")
    )
