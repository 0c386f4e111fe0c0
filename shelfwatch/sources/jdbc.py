"""Catalog tables in a relational database over JDBC.

* :func:`scan` reads a table in parallel, one range of ``id`` per task.
* :func:`append` and :func:`insert_rows` write with batched statements; Spark
  binds NULLs with the column's SQL type.
* :func:`keyed_update` writes the changed rows to a staging table in
  parallel and then applies one set-based ``MERGE`` on ``SKU_ID``, instead of
  a statement per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.schemas import TABLE_SCHEMAS


def scan(spark: SparkSession, url: str, table: str, name: str | None = None,
         num_partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` with ``num_partitions`` range reads on ``id``; columns
    are cast to the declared catalog types and times read zone-less."""
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
              .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
              .load().first())
    reader = (spark.read.format("jdbc").options(url=url, dbtable=table, **props)
              .option("preferTimestampNTZ", "true"))
    if bounds is not None and bounds["lo"] is not None:
        reader = (reader.option("partitionColumn", "id")
                  .option("lowerBound", str(bounds["lo"])).option("upperBound", str(int(bounds["hi"]) + 1))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    schema = TABLE_SCHEMAS.get(name or table)
    if schema is None:
        return df
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
           batch_size: int = 10000) -> None:
    """Append rows with batched inserts; existing rows are not touched."""
    (df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batch_size),
                                     **(properties or {}))
     .mode("append").save())


def insert_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10000) -> None:
    """Insert first-seen price or rating rows in batches (typed NULLs)."""
    append(df, url, table, properties, batch_size)


def merge_statement(target: str, staging: str, key: str, columns: list[str]) -> str:
    """``MERGE`` that overwrites ``columns`` of target rows matching ``key``."""
    sets = ", ".join(f"{c} = s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {sets}")


def keyed_update(spark: SparkSession, df: DataFrame, url: str, target: str, columns: list[str],
                 key: str = "SKU_ID", properties: dict[str, str] | None = None) -> None:
    """Overwrite ``columns`` (values and ``updated``) of target rows whose
    ``key`` matches a row of ``df``, as one set-based merge."""
    staging = f"{target}_staging"
    (df.select(key, *columns).write.format("jdbc")
     .options(url=url, dbtable=staging, truncate="true", **(properties or {}))
     .mode("overwrite").save())
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, key, columns))
        stmt.close()
    finally:
        conn.close()
