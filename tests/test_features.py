from pyspark.sql import functions as F

from lakeworks.operators.features import (
    one_hot,
    one_hot_vectors,
    ordinal_encode,
    split_column,
    standard_scores,
    standardize,
)


def test_one_hot_levels_nulls_and_reference_level(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "c")], "id int, r string")
    full = one_hot(df, ["r"])
    assert full.columns == ["id", "r_a", "r_b", "r_c"]
    rows = {r.id: (r.r_a, r.r_b, r.r_c) for r in full.collect()}
    assert rows[3] == (False, False, False) and rows[1] == (False, True, False)
    assert one_hot(df, ["r"], drop_first=True).columns == ["id", "r_b", "r_c"]


def test_ordinal_encoding_leaves_unmapped_null(spark):
    df = spark.createDataFrame([("Low",), ("High",), ("Critical",), (None,)], "p string")
    codes = [r[0] for r in df.select(ordinal_encode(F.col("p"), {"Low": 0, "Medium": 1, "High": 2})).collect()]
    assert codes == [0, 2, None, None]


def test_standardize_population_sd_and_constant_column(spark):
    df = spark.createDataFrame([(k, 2.0 * (k % 2), 0.1) for k in range(10)], "id int, x double, c double")
    rows = {r.id: (r.x, r.c) for r in standardize(df, ["x", "c"], keep=["id"]).collect()}
    assert rows == {k: (2.0 * (k % 2) - 1, 0.0) for k in range(10)}


def test_split_depends_only_on_key(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r.k: r.s for r in df.select("k", split_column("42", 0.2, F.col("k")).alias("s")).collect()}
    b = {r.k: r.s for r in df.repartition(9).select("k", split_column("42", 0.2, F.col("k")).alias("s")).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    assert 0.15 < sum(v == "test" for v in a.values()) / len(a) < 0.25


def test_one_hot_vectors_of_many_levels(spark):
    sample = spark.range(200_000).select(F.col("id").cast("string").alias("city"), F.lit(None).cast("string").alias("none"))
    rows = spark.createDataFrame([(1, "0", "x"), (2, "199999", None), (3, None, "x"), (4, "unseen", "x"), (4, "unseen", "x")],
                                 "id int, city string, none string")
    found = [(r.id, r.v.size, r.v.toArray().nonzero()[0].tolist()) for r in one_hot_vectors(rows, sample, ["city", "none"], "v").collect()]
    last = sorted(map(str, range(200_000))).index("199999")
    assert sorted(found) == [(1, 200_000, [0]), (2, 200_000, [last]), *[(k, 200_000, []) for k in (3, 4, 4)]]


def test_scores_of_missing_and_constant_values(spark):
    rows = spark.createDataFrame([(1.0, 5), (3.0, 5), (None, None), (float("nan"), 5)], "x double, c int")
    scores = standard_scores(rows, rows, ["x", "c"])
    assert [tuple(r) for r in rows.select(scores["x"], scores["c"]).collect()] == [(-1, 0), (1, 0), (0, 0), (0, 0)]
