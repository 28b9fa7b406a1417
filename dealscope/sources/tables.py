"""Table readers for a data folder holding one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the engine's tables with its fixed schema.

    Passing the schema skips footer-based inference and pins the column
    types; Catalyst still prunes columns and pushes filters into the scan.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listing history log."""
    return read_table(spark, folder, "offer_listings")


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """The saved shopping-search responses."""
    return read_table(spark, folder, "search_responses")


def history_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw per-phrase history files, one row per file."""
    return read_table(spark, folder, "history_files")


def stored_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The report cache from earlier analyses."""
    return read_table(spark, folder, "stored_reports")


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request log of the search service."""
    return read_table(spark, folder, "search_requests")


def write_history(history: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Persist a retained history to a new location, as Parquet or JSON lines.

    The location must not exist yet: a history is written as a new
    snapshot, never over the one it was computed from.
    """
    writer = history.write.mode("errorifexists")
    if fmt == "json":
        writer.option("ignoreNullFields", False).option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        ).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown history format: {fmt}")
