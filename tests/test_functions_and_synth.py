"""Column helpers, model reads and the synthetic batch generator."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from subscription_warehouse.functions import cast_columns, load_epoch_seconds, split_expiry, stamp_batch
from subscription_warehouse.plans import quality, synth
from subscription_warehouse.sources.tables import read_model, replace_table, schema_name


def test_cast_columns_is_strict(spark):
    df = spark.createDataFrame([("00501", "-134.33439", "1710598506")], "z string, lng string, t string")
    row = cast_columns(df, {"z": "long", "lng": "double", "t": "timestamp_ntz"}).first()
    assert row["z"] == 501 and row["lng"] == -134.33439 and str(row["t"]) == "2024-03-16 14:15:06"
    bad = spark.createDataFrame([("12.5x",)], "lng string")
    with pytest.raises(Exception, match="not a number"):
        cast_columns(bad, {"lng": "double"}).collect()


def test_stamp_batch_styles(spark):
    df = spark.range(1)
    assert stamp_batch(df, "2024-03-16 14:15:06").first()["dt_current_timestamp"] == "2024-03-16 14:15:06"
    assert stamp_batch(df, "2024-03-16 14:15:06", "epoch").first()["dt_current_timestamp"] == 1710598506


def test_load_time_text_and_split_expiry(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:01", "2027-03-01"), ("junk", None)], "t string, e string")
    year, month = split_expiry("e")
    rows = df.select(load_epoch_seconds("t").alias("s"), year.alias("y"), month.alias("m")).collect()
    assert (rows[0]["s"], rows[0]["y"], rows[0]["m"]) == (1704067201, "2027", "03")
    assert rows[1]["s"] is None and rows[1]["y"] is None


def test_read_model_by_layer_and_target(spark):
    location = tempfile.mkdtemp(prefix="models-")
    replace_table(spark.range(3), f"{location}/prod_staging", "stg_bank")
    assert read_model(spark, location, "stg_bank", " staging ", "prod").count() == 3
    assert schema_name("analytics", None) == "analytics"


@pytest.mark.parametrize("partitions", [1, 5])
def test_synthetic_batch_passes_raw_checks_and_repeats(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        batch = synth.synth_batch(spark, 300, 9, "2024-05-01 10:00:00", offset=7)
        checks = [c for c in quality.declared_checks() if c.table in batch]
        assert len(checks) == 29
        report = quality.run_checks(batch, checks)
        assert report.where(~F.col("passed")).count() == 0
        again = synth.synth_batch(spark, 300, 9, "2024-05-01 10:00:00", offset=7)
        for name, df in batch.items():
            assert df.count() == 300
            assert df.exceptAll(again[name]).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_legacy_ids_collide(spark):
    batch = synth.synth_batch(spark, 500, 3, "2024-05-01 10:00:00", ids="legacy")
    ids = batch["bank"].select("id")
    assert ids.where((F.col("id") < 1000) | (F.col("id") > 9999)).count() == 0
    assert quality.check_unique(batch["bank"], "bank", "id").count() > 0


def test_synthetic_batch_passes_all_45_checks_through_the_warehouse(spark):
    from subscription_warehouse.plans import staging, star
    batch = synth.synth_batch(spark, 400, 21, "2024-06-01 08:00:00", offset=1)
    built = star.build_star(staging.build_staging(batch))
    report = quality.run_checks({**batch, **built})
    assert report.count() == 45
    assert [tuple(r) for r in report.where(~F.col("passed")).collect()] == []
    assert built["fact_transactions"].count() == 400
