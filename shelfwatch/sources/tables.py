"""Reading raw records and stored catalog tables with their declared schemas.

Every read passes an explicit schema, so nothing is inferred from the data and
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.schemas import RAW_FIELDS, RAW_LISTINGS, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a table folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder (``<folder>/<name>.parquet``)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def ingest_raw_records(spark: SparkSession, path: str, fmt: str = "parquet",
                       schema: T.StructType = RAW_LISTINGS) -> DataFrame:
    """Read delivered raw listing files with the fixed all-text schema.

    Keys missing from a record come back NULL and keys outside the schema are
    dropped; values are not trimmed or folded.  ``fmt`` is any file format
    Spark reads with a schema (``parquet``, ``json``, ``orc``, ``csv``).
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    elif fmt == "csv":
        # A schema would match columns by position, so the header is read first.
        found = spark.read.option("header", "true").csv(path)
        return found.select(*[(F.col(f"`{f.name}`") if f.name in found.columns else F.lit(None))
                              .cast(f.dataType).alias(f.name) for f in schema])
    return reader.format(fmt).load(path)


def records_from_map(df: DataFrame, map_col: str | Column,
                     keep: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Turn a ``map<string,string>`` column of raw records into the twelve raw
    text columns; an absent key is NULL and extra keys are ignored."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    kept = [c for c in keep if c in df.columns]
    return df.select(*kept, *[F.try_element_at(m, F.lit(k)).alias(k) for k in RAW_FIELDS])


def spread(df: DataFrame, min_partitions: int | None = None, per_core: int = 1) -> DataFrame:
    """Round-robin rows over at least the session's default parallelism, or
    ``per_core`` times that, when a scan yields fewer partitions (a few large
    files or row groups), so per-row work such as parsing uses every core.  Inputs that already have
    enough partitions, as large tables do, are returned unchanged and are not
    shuffled."""
    if df.isStreaming:
        return df
    try:
        want = min_partitions or per_core * df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(want) if have < want else df
