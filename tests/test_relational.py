import json
import os
import tempfile

from pyspark.sql import types as T
from lakeworks.sources import sinks


def test_raw_csv_json_and_staging(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    # a headerless dimension file with a byte-order mark, a null token and trailing blanks (made up)
    with open(os.path.join(folder, "product.csv"), "w", encoding="utf-8") as fh:
        fh.write("\ufeff1,Widget ,Null,2.5\n2,Gadget,x,3.0\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
                           T.StructField("note", T.StringType()), T.StructField("price", T.DoubleType())])
    rows = sinks.read_raw_csv(spark, os.path.join(folder, "product.csv"), schema).collect()
    assert [tuple(r) for r in rows] == [("1", "Widget", None, 2.5), ("2", "Gadget", "x", 3.0)]
    docs = os.path.join(folder, "docs")
    os.makedirs(docs)
    with open(os.path.join(docs, "a.json"), "w") as fh:
        json.dump([{"id": "t1", "cart": [{"p": "x"}]}, {"id": "t2", "cart": []}], fh)
    doc_schema = "id string, cart array<struct<p: string>>"
    assert spark.read.schema(doc_schema).option("multiLine", "true").json(docs).count() == 2
    assert sinks.read_json_documents(spark, docs, T.StructType.fromDDL(doc_schema)).count() == 2
    # made-up event lines; the last one is deliberately truncated
    lines = os.path.join(folder, "events")
    os.makedirs(os.path.join(lines, "2021", "01"))
    with open(os.path.join(lines, "2021", "01", "e.json"), "w") as fh:
        fh.write('{"UserId": "7", "Length": "200.4"}\n{"UserId": "", "Length": 1}\n{"UserId": "8", "Len\n')
    stage_schema = T.StructType([T.StructField("userid", T.LongType()), T.StructField("length", T.DoubleType())])
    staged = sinks.stage_json(spark, lines + "/2021/01", stage_schema).collect()
    assert (7, 200.4) in [tuple(r) for r in staged]
    by_path = sinks.stage_json(spark, lines + "/2021/01", stage_schema, ["$.UserId", "$.Length"]).collect()
    assert (7, 200.4) in [tuple(r) for r in by_path]
    good, bad = sinks.read_json_lines(spark, lines, stage_schema)
    assert good.count() == 2 and bad.count() == 1


def test_schema_evolution_and_external_table(spark):
    folder = tempfile.mkdtemp(prefix="zone-")
    spark.createDataFrame([(1,)], "a int").write.parquet(folder + "/run=1")
    spark.createDataFrame([(2, "x")], "a int, b string").write.parquet(folder + "/run=2")
    merged = sinks.read_evolving(spark, folder)
    assert set(merged.columns) >= {"a", "b"} and merged.where("b IS NULL").count() == 1
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    table = sinks.external_table(spark, "ext_zone", schema, folder + "/run=2")
    assert table.count() == 1


def test_csv_round_trip_of_awkward_text(spark):
    # made-up values chosen to need quoting
    rows = [("a,b", 'say "hi"', "line1\nline2"), ("  padded  ", "", None), ("plain", "x", "y"),
            ("\\N", "\\\\N", "\\"), (None, "\\n", "a\\N")]
    df = spark.createDataFrame(rows, "p string, q string, r string")
    back = sinks.write_csv(df, "csv_test", "awkward")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_publish_replaces_and_handles_layout_change(spark):
    first = sinks.publish(spark.createDataFrame([(1,), (2,)], "a int"), "pub_test", "t")
    assert first.count() == 2
    again = sinks.publish(spark.createDataFrame([(3,)], "a int"), "pub_test", "t")
    assert [r.a for r in again.collect()] == [3]
    changed = sinks.publish(spark.createDataFrame([(4, "x")], "a int, b string"), "pub_test", "t")
    assert changed.columns == ["a", "b"] and [tuple(r) for r in spark.table("pub_test.t").collect()] == [(4, "x")]
