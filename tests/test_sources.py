"""Raw record ingestion, table appends and the JDBC statements."""

from __future__ import annotations

import json
import os

import pytest
from compare import data_dir
from pyspark.errors import PySparkException

from shelfwatch.operators.normalize import normalize_listings, validate_listings
from shelfwatch.schemas import RAW_LISTINGS
from shelfwatch.session import fresh_dir
from shelfwatch.sources import jdbc
from shelfwatch.sources.files import append_table, read_catalog_table
from shelfwatch.sources.tables import ingest_raw_records, read_table, records_from_map, spread, table_path


def test_json_records_keep_text_and_fill_missing_keys(spark):
    folder = fresh_dir(spark, "json")
    os.makedirs(folder)
    # Made-up delivered records: one lacks keys, one carries an unknown key.
    records = [{"batch_id": 1, "KeyWord": "lait ", "SKU_ID": "A", "Price": " 2,35 €", "Create": "2026-04-01 06:00:00"},
               {"batch_id": 2, "KeyWord": "riz", "SKU_ID": "B", "extra": "x", "Ratings": "+5"}]
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        for r in records:
            fh.write(json.dumps(r, ensure_ascii=False) + "\n")
    df = ingest_raw_records(spark, folder, fmt="json")
    assert df.columns == RAW_LISTINGS.fieldNames()
    rows = {r.SKU_ID: r.asDict() for r in df.collect()}
    assert rows["A"]["KeyWord"] == "lait " and rows["A"]["Price"] == " 2,35 €" and rows["A"]["Brand"] is None
    assert rows["B"]["Ratings"] == "+5" and "extra" not in rows["B"]


def test_parquet_records_read_back_unchanged(spark):
    raw = ingest_raw_records(spark, table_path(data_dir("odd"), "raw_listings"))
    again = read_table(spark, data_dir("odd"), "raw_listings")
    assert raw.exceptAll(again).count() == 0 and again.exceptAll(raw).count() == 0


def test_records_from_a_map_column(spark):
    df = spark.createDataFrame([(3, {"SKU_ID": "S", "Price": "1 €", "junk": "j"})],
                               "batch_id bigint, m map<string,string>")
    row = records_from_map(df, "m").first()
    assert row.batch_id == 3 and row.SKU_ID == "S" and row.Price == "1 €" and row.KeyWord is None


def test_normalize_can_fail_on_the_first_rejected_record(spark):
    raw = read_table(spark, data_dir("odd"), "raw_listings")
    with pytest.raises(PySparkException, match="rejected listing record"):
        normalize_listings(raw, on_reject="fail").collect()
    kept = raw.exceptAll(validate_listings(raw).drop("reason")).collect()
    accepted = spark.createDataFrame(kept, RAW_LISTINGS)
    assert normalize_listings(accepted, on_reject="fail").count() == normalize_listings(raw).count()


def test_append_keeps_existing_rows(spark):
    target = fresh_dir(spark, "brands")
    brand = read_table(spark, data_dir("sf0.001"), "brand_catalog")
    append_table(brand, target)
    extra = spark.createDataFrame([(10_000, "Nouvelle marque")], "id bigint, Brand string")
    append_table(extra, target)
    back = read_catalog_table(spark, target, "brand_catalog")
    assert back.count() == brand.count() + 1
    assert back.exceptAll(brand.unionByName(extra)).count() == 0


def test_spread_only_repartitions_small_scans(spark):
    df = spark.range(100).coalesce(1)
    assert spread(df).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide


def test_merge_statement():
    sql = jdbc.merge_statement("sku_prices", "sku_prices_staging", "SKU_ID", ["Price", "updated"])
    assert sql == ("MERGE INTO sku_prices t USING sku_prices_staging s ON t.SKU_ID = s.SKU_ID "
                   "WHEN MATCHED THEN UPDATE SET Price = s.Price, updated = s.updated")


def test_rejected_rows_from_the_typing_pass(spark):
    from shelfwatch.operators.normalize import rejected_from_typed, type_records
    raw = read_table(spark, data_dir("odd"), "raw_listings")
    one_pass = rejected_from_typed(type_records(raw, keep_raw=True))
    direct = validate_listings(raw)
    assert one_pass.columns == direct.columns
    assert one_pass.exceptAll(direct).count() == 0 and direct.exceptAll(one_pass).count() == 0


def test_csv_columns_are_matched_by_header(spark):
    path = fresh_dir(spark, "csv")
    spark.createDataFrame([("A1", 7, "riz", "x")], "SKU_ID string, batch_id long, KeyWord string, other string").write.option(
        "header", "true").csv(path)
    row = ingest_raw_records(spark, path, "csv").first()
    assert (row.SKU_ID, row.batch_id, row.KeyWord, row.Price) == ("A1", 7, "riz", None)
