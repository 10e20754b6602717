import tempfile

from pyspark.sql import functions as F

from lakeworks.plans import lakehouse as lh
from lakeworks.sources.tables import read_table
from lakeworks.streaming.incremental import incremental_accelerometer_trusted, stream_trusted_readings


def _multiset(df):
    from collections import Counter

    return Counter(tuple(None if v != v else v for v in r) for r in df.collect())


def test_restarts_process_each_file_once(spark, odd):
    customers = read_table(spark, odd, "customer_landing")
    trusted = lh.trusted_customers(customers).cache()
    readings = read_table(spark, odd, "accelerometer_landing")
    parts = readings.withColumn("_part", F.pmod(F.hash("user", "timeStamp", "x"), F.lit(4)))
    landing = tempfile.mkdtemp(prefix="landing-")
    output = tempfile.mkdtemp(prefix="trusted-")
    # two files arrive, the stream runs and stops; two more arrive; it restarts
    for p in (0, 1):
        parts.where(F.col("_part") == p).drop("_part").write.parquet(f"{landing}/batch{p}")
    first = stream_trusted_readings(spark, landing, trusted, output, max_files_per_trigger=1).count()
    for p in (2, 3):
        parts.where(F.col("_part") == p).drop("_part").write.parquet(f"{landing}/batch{p}")
    result = stream_trusted_readings(spark, landing, trusted, output, max_files_per_trigger=1)
    expected = lh.trusted_readings(readings, trusted)
    assert 0 < first < result.count()
    assert _multiset(result) == _multiset(expected)
    again = stream_trusted_readings(spark, landing, trusted, output, max_files_per_trigger=1)
    assert again.count() == result.count()


def test_query_matches_batch_zone(spark, odd):
    streamed = incremental_accelerometer_trusted(spark, odd)
    batch = lh.accelerometer_trusted(spark, odd)
    assert _multiset(streamed) == _multiset(batch)
    assert incremental_accelerometer_trusted(spark, odd).count() == batch.count()
