"""Reruns, odd files and degenerate columns: nothing is lost, emptied or silently wrong."""

import datetime as dt
import os

import numpy as np
import pytest

from lakeworks.operators import regression
from lakeworks.operators.cleaning import drop_incomplete
from lakeworks.operators.logistic import SeparationError, fit_logit_many
from lakeworks.operators.moments import moments
from lakeworks.operators.pca import principal_components
from lakeworks.plans import lakehouse, warehouse
from lakeworks.streaming.incremental import incremental_accelerometer_trusted


@pytest.fixture
def root(spark, tmp_path):
    """Landing tables with one consenting customer and three readings, the readings in a folder of two parts."""
    spark.createDataFrame([("Ann", "a@x", "1", None, "s1", 1, 1, 1, 1)],
                          lakehouse.read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "customer_landing").schema
                          ).write.parquet(f"{tmp_path}/customer_landing.parquet")
    readings = spark.createDataFrame([("a@x", k, 0.0, 0.0, 0.0) for k in range(3)], "user string, timeStamp long, x float, y float, z float")
    readings.repartition(2).write.parquet(f"{tmp_path}/accelerometer_landing.parquet")
    return str(tmp_path)


def test_stream_reads_folder_tables_and_late_files_with_old_dates(spark, root):
    assert incremental_accelerometer_trusted(spark, root).count() == 3
    more = spark.createDataFrame([("a@x", 9, 0.0, 0.0, 0.0)], "user string, timeStamp long, x float, y float, z float")
    more.coalesce(1).write.mode("append").parquet(f"{root}/accelerometer_landing.parquet")
    newest = max((e for e in os.scandir(f"{root}/accelerometer_landing.parquet") if e.name.endswith(".parquet")), key=lambda e: e.stat().st_mtime)
    month_ago = newest.stat().st_mtime - 30 * 86400
    os.utime(newest.path, (month_ago, month_ago))
    assert incremental_accelerometer_trusted(spark, root).count() == 4


def test_trusted_readings_need_no_device_table(spark, root):
    assert lakehouse.accelerometer_trusted(spark, root).count() == 3


def test_failed_load_keeps_every_table(spark, odd, tmp_path):
    before = {r.table_name: r.row_count for r in warehouse.warehouse_load(spark, odd).collect()}
    with pytest.raises(Exception):
        warehouse.warehouse_load(spark, str(tmp_path))
    assert {name: spark.table(f"{warehouse.DATABASE}.{name}").count() for name in before} == before


def test_rerun_for_a_date_without_events_empties_its_partition(spark, odd, tmp_path):
    log = warehouse.read_table(spark, odd, "play_log")
    first = log.selectExpr("date(timestamp_millis(min(ts)))").first()[0]
    assert warehouse.stage_events_for_date(spark, odd, first).count() > 0
    log.where("false").write.parquet(f"{tmp_path}/play_log.parquet")
    assert warehouse.stage_events_for_date(spark, str(tmp_path), first).count() == 0
    assert warehouse.stage_events_for_date(spark, odd, first + dt.timedelta(1)).count() >= 0


@pytest.mark.parametrize("labels", [[0, 0, 0, 1, 1, 1], [0, 0, 1, 0, 1, 1]])
def test_separated_classes_fail(spark, labels):
    xs = [1.0, 2.0, 3.0, 3.0, 4.0, 5.0]
    rows = spark.createDataFrame(list(zip(labels, xs)), "y int, x double")
    with pytest.raises(SeparationError):
        fit_logit_many(rows, "y", [["x"]])


def test_constant_features_are_exactly_constant(spark):
    rows = spark.createDataFrame([(0.1, 1.0, float(k), float(k * k % 7)) for k in range(1000)], "a double, b double, c double, d double")
    found = principal_components(rows, ["a", "b", "c", "d"])
    assert found.sd[0] == found.sd[1] == 0
    assert np.allclose([x[1] for x in found.explained()][2:], 0)
    assert rows.select(found.z("a").alias("z")).distinct().collect() == [(0.0,)]
    inflation = dict(regression.variance_inflation(moments(rows, ["a", "b", "c", "d"]), ["a", "b", "c", "d"]))
    assert inflation["a"] is None and inflation["b"] is None and inflation["c"] >= 1


def test_ordered_differences_with_one_far_key(spark):
    rows = spark.createDataFrame([(k, float(k % 3)) for k in range(500)] + [(10**15, 5.0)], "k long, v double")
    values = [float(k % 3) for k in range(500)] + [5.0]
    found = regression.ordered_square_diff_sum(rows, "k", rows["v"], rows_per_bucket=50)
    assert found == pytest.approx(float(np.sum(np.diff(values) ** 2)))


def test_nan_is_a_value(spark):
    rows = spark.createDataFrame([(float("nan"), 1), (1.0, None), (1.0, 1)], "a double, b int")
    assert drop_incomplete(rows).count() == 2
