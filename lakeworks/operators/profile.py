"""Table profiles computed in a fixed number of passes, whatever the column count.

Each profile folds all columns into one aggregation (or unpivots them into
``(column_name, value)`` pairs first), so adding columns widens one job
instead of adding jobs.  Missing means null, or NaN for floating columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.operators.quantiles import exact_quantiles, exact_quantiles_frame

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating columns."""
    col = F.col(name)
    return (col.isNull() | F.isnan(col)) if _is_float(df, name) else col.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The value with NaN turned into null, so aggregates skip it."""
    col = F.col(name)
    return F.when(~F.isnan(col), col) if _is_float(df, name) else col


def columns_of_type(df: DataFrame, *types) -> list[str]:
    """Names of the columns whose type is one of ``types``, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def _unpivot_rows(totals: DataFrame, labels: list[tuple[str, dict[str, Column]]]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), *[v.alias(k) for k, v in vals.items()])
                     for name, vals in labels])
    return totals.select(F.explode(rows).alias("_r")).select("_r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type, row count, missing values; plus rows with any missing value."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.greatest(*[missing(df, c) for c in names]) if len(names) > 1 else missing(df, names[0])).alias("_any")]
    aggs += [F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(names)]
    totals = df.agg(*aggs)
    labels = [
        (c, {"data_type": F.lit(df.schema[c].dataType.simpleString()), "rows": F.col("_rows"),
             "nulls": F.col(f"_m{i}"), "rows_with_missing": F.col("_any")})
        for i, c in enumerate(names)
    ]
    return _unpivot_rows(totals, labels)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Total rows, distinct rows (nulls equal) and the rows repeating an earlier one."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


def long_form(df: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot ``names`` into ``(column_name, value)`` rows, values as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in names])
    return df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value")


def distinct_values(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Every distinct value (null included) of each text column with its row count."""
    names = names or columns_of_type(df, T.StringType)
    return long_form(df, names).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_numeric(df: DataFrame, names: list[str] | None = None, approximate: bool = False) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric column.

    Moments come from one aggregation.  Quartiles are exact, found
    for all columns at once in parts of bounded size;
    ``approximate=True`` uses mergeable sketches instead.
    """
    names = names or columns_of_type(df, *NUMERIC_TYPES)
    aggs = []
    for i, c in enumerate(names):
        v = present_value(df, c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_a{i}"), F.stddev_samp(v).alias(f"_s{i}"),
                 F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
        if approximate:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], 10_000).alias(f"_q{i}"))
    totals = df.agg(*aggs)
    if approximate:
        quartiles = {c: [F.col(f"_q{i}")[k] for k in range(3)] for i, c in enumerate(names)}
    else:
        long = long_form_numeric(df, names)
        exact = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
        quartiles = {c: [F.lit(q).cast("double") for q in exact.get((c,), [None, None, None])] for c in names}
    labels = [
        (c, {"count": F.col(f"_n{i}"), "mean": F.col(f"_a{i}"),
             "std": F.when(F.col(f"_n{i}") >= 2, F.col(f"_s{i}")), "min": F.col(f"_lo{i}"),
             "q1": quartiles[c][0].cast("double"), "median": quartiles[c][1].cast("double"),
             "q3": quartiles[c][2].cast("double"), "max": F.col(f"_hi{i}")})
        for i, c in enumerate(names)
    ]
    return _unpivot_rows(totals, labels)


def long_form_numeric(df: DataFrame, names: list[str], keep: list[str] = ()) -> DataFrame:
    """Unpivot numeric ``names`` into ``(*keep, column_name, value)`` with NaN as null."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), present_value(df, c).cast("double").alias("value")) for c in names])
    return df.select(*keep, F.explode(pairs).alias("_p")).select(*keep, "_p.column_name", "_p.value")


def describe_categorical(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties: first by code point) and its count."""
    names = names or columns_of_type(df, T.StringType)
    counts = (
        long_form(df, names).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"), F.col("n").alias("n")))
    summary = counts.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("unique"), best.alias("_b"))
    every = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    return every.join(summary, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("_b.v").alias("top"),
        F.col("_b.n").alias("freq"),
    )


def negative_values(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows with a value below zero and the smallest value, per column."""
    aggs = []
    for i, c in enumerate(names):
        v = present_value(df, c).cast("double")
        aggs += [F.count_if(v < 0).alias(f"_neg{i}"), F.min(v).alias(f"_min{i}")]
    totals = df.agg(*aggs)
    labels = [(c, {"negatives": F.col(f"_neg{i}"), "min_value": F.col(f"_min{i}")}) for i, c in enumerate(names)]
    return _unpivot_rows(totals, labels)


def grouped_stats(df: DataFrame, key: str, measures: list[str], stats=("mean", "median", "min", "max")) -> DataFrame:
    """Per key: ``<measure>_<stat>`` for every measure; NaN and null are skipped, null keys dropped.

    Means and extremes are one aggregation; medians are exact, found in
    parts so that no key's values meet in one task, and joined back by key.
    """
    makers = {"mean": F.avg, "min": F.min, "max": F.max}
    keyed = df.where(F.col(key).isNotNull())
    aggs = []
    for m in measures:
        v = present_value(df, m).cast("double")
        aggs += [makers[s](v).cast("double").alias(f"{m}_{s}") for s in stats if s != "median"]
    out = keyed.groupBy(key).agg(*aggs)
    if "median" in stats:
        long = long_form_numeric(keyed, measures, keep=[key])
        medians = exact_quantiles_frame(long, [key, "column_name"], "value", [0.5], ["median"])
        wide = medians.groupBy(key).agg(*[
            F.max(F.when(F.col("column_name") == m, F.col("median"))).alias(f"{m}_median") for m in measures
        ])
        out = out.join(wide, key, "left")
    order = [f"{m}_{s}" for m in measures for s in stats]
    return out.select(key, *[F.coalesce(F.col(c), F.lit(None).cast("double")).alias(c) for c in order])


def column_fill(df: DataFrame) -> DataFrame:
    """(column_name, null_rows, distinct_values) of every column; none for an empty table.

    Each distinct value becomes one counted row, so no task holds all values of a column.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns]))
    values = df.select(pairs.alias("p")).select("p.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
        F.count("value").alias("distinct_values"))
