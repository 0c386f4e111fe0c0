"""Scanning and appending catalog tables kept as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.schemas import TABLE_SCHEMAS
from shelfwatch.session import fresh_dir


def read_catalog_table(spark: SparkSession, path: str, name: str, ranges: int | None = None) -> DataFrame:
    """Read a whole catalog table from Parquet with its declared types.

    The scan is split across tasks by file and row group.  With ``ranges`` the
    rows come in that many partitions by ranges of ``id``, as a database read
    delivers them, at the cost of a shuffle.
    """
    schema = TABLE_SCHEMAS[name]
    rows = spark.read.schema(schema).parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return rows if ranges is None else rows.repartitionByRange(ranges, "id")


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table; existing files are never touched."""
    df.write.mode("append").parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it
    back: later steps neither recompute it nor depend on any one executor."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# DuckDB oracle for a whole-table scan of the stored SKU table.
SKU_TABLE_SQL = "SELECT * FROM sku_catalog"
