"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.files import saved

__all__ = ["corpus_table", "saved"]


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
