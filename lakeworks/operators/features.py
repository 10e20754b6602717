"""Feature preparation: ordinal and one-hot encodings, z-scores, reproducible splits."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.functions.keys import hash_split
from lakeworks.operators.relational import number_sorted


def ordinal_encode(col: Column, mapping: dict[str, int]) -> Column:
    """Map labels to numbers with a literal map; an unmapped label or null gives null."""
    literal = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(literal, col)


def levels(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of ``column``."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def one_hot(df: DataFrame, columns: list[str], drop_first: bool = False) -> DataFrame:
    """Replace each column by ``<col>_<value>`` indicators in sorted level order.

    A null value gives all indicators false.  With ``drop_first`` the first
    sorted level is the reference level and gets no column.  Every level becomes
    a column, so the levels read here are the result's column names.
    """
    out = df
    for c in columns:
        values = levels(df, c)
        if drop_first:
            values = values[1:]
        out = out.withColumns({f"{c}_{v}": F.coalesce(F.col(c) == F.lit(v), F.lit(False)) for v in values}).drop(c)
    return out


def standardize(df: DataFrame, columns: list[str], keep: list[str] = ()) -> DataFrame:
    """Z-scores with the mean and population standard deviation; a constant column gives 0.

    The moments come from one aggregation and are applied as literals, so the
    rows are read twice but never shuffled.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"m{i}"), F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"s{i}")]
    moments = df.agg(*aggs).collect()[0]
    exprs = []
    for i, c in enumerate(columns):
        mean, sd = moments[f"m{i}"], moments[f"s{i}"]
        z = F.lit(0.0) if not sd else (F.col(c) - F.lit(mean)) / F.lit(sd)
        exprs.append(z.cast("double").alias(c))
    return df.select(*keep, *exprs)


def standard_scores(rows: DataFrame, sample: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Z-scores of ``columns`` by the mean and population standard deviation of ``sample``.

    A missing value (null or NaN) and every value of a column that is constant in the sample score 0.
    """
    known = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    found = sample.agg(*[F.avg(known[c]).alias(f"m{i}") for i, c in enumerate(columns)], *[
        F.when(F.min(known[c]) < F.max(known[c]), F.stddev_pop(known[c])).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    return {
        c: F.coalesce((known[c] - F.lit(found[f"m{i}"])) / F.lit(found[f"s{i}"]), F.lit(0.0)) if found[f"s{i}"] else F.lit(0.0)
        for i, c in enumerate(columns)
    }


def one_hot_vectors(rows: DataFrame, sample: DataFrame, columns: list[str], output: str) -> DataFrame:
    """Add ``output``: one sparse vector per row with an indicator for each value that ``columns`` take in ``sample``.

    Values are numbered on the cluster in code-point order and looked up by joins, so a
    column may have millions of them: none becomes a column, and no list of them reaches
    the driver.  Null and values that the sample lacks set no indicator.
    """
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler

    sizes = {}
    for i, c in enumerate(columns):
        numbers = number_sorted(sample.select(c).where(F.col(c).isNotNull()).distinct(), c, f"_level{i}")
        size = numbers.count()
        if size:
            sizes[f"_level{i}"] = size
            rows = rows.join(numbers, c, "left").withColumn(
                f"_level{i}", F.coalesce(F.col(f"_level{i}") - 1, F.lit(size)).cast("double"))
    vectors = [f"{name}_vector" for name in sizes]
    if sizes:
        # the encoder learns the number of levels from the highest one; any higher number stands for none
        highest = rows.sparkSession.createDataFrame([tuple(float(size - 1) for size in sizes.values())], list(sizes))
        encoder = OneHotEncoder(inputCols=list(sizes), outputCols=vectors, handleInvalid="keep", dropLast=True)
        rows = encoder.fit(highest).transform(rows)
    return VectorAssembler(inputCols=vectors, outputCol=output).transform(rows).drop(*sizes, *vectors)


def split_column(seed: str, test_share: float, *keys: Column) -> Column:
    """'test' or 'train' by a hash of the seed and the key columns."""
    return F.when(hash_split(seed, test_share, *keys), F.lit("test")).otherwise(F.lit("train"))
