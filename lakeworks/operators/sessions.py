"""Per-user event sequences: marker counts and next-marker lookups without a per-user sort.

Questions like "how many downgrades does this user submit at or after each
event" or "which home visit closes this play's segment" are suffix queries
over each user's events in time order.  A window partitioned by user alone
would sort a whole user's history in one task, and one user (the logged-out
blank id, a bot) can hold a large share of all events.  Instead the time axis
is cut into buckets: each (user, bucket) is handled by its own window, and a
small per-(user, bucket) summary carries the counts of later buckets across
bucket edges.  The result is exact for any bucket size, so the width is
chosen from the data: narrow enough that the busiest user's bucket stays
small, however much of the log that user holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
MAX_BUCKET_ROWS = 2_000_000


def bucket_width(df: DataFrame, user_col: str, ts_col: str, max_rows: int = MAX_BUCKET_ROWS) -> int:
    """A bucket width (ms) that keeps the busiest (user, bucket) near ``max_rows`` rows.

    Starts from one hour and narrows it in proportion to the busiest
    (user, hour) count, found by one map-side-combined aggregation.
    """
    busiest = (
        df.groupBy(user_col, F.floor(F.col(ts_col) / F.lit(HOUR_MS)).alias("_h"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.max("_n"))
        .collect()[0][0]
    )
    if not busiest or busiest <= max_rows:
        return HOUR_MS
    return max(1, HOUR_MS * max_rows // busiest)


def markers_at_or_after(
    df: DataFrame,
    user_col: str,
    ts_col: str,
    is_marker: Column,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Add ``markers_after`` and ``next_marker_ts`` to every row of ``df``.

    ``markers_after`` counts the rows of the same user flagged by ``is_marker``
    whose time is at or after the row's time (rows at the same instant count,
    the row itself included, repeats counted).  ``next_marker_ts`` is the
    earliest such marker time, null when none follows.  ``bucket_ms`` fixes
    the time-bucket width; by default it is sized from the data.
    """
    if bucket_ms is None:
        bucket_ms = bucket_width(df, user_col, ts_col)
    ts = F.col(ts_col)
    flagged = (
        df.withColumn("_bucket", F.floor(ts / F.lit(bucket_ms)))
        .withColumn("_is_marker", F.when(is_marker, 1).otherwise(0))
        .withColumn("_marker_ts", F.when(is_marker, ts))
    )
    # Suffix over the rest of the row's own bucket; RANGE includes same-time peers.
    within = (
        Window.partitionBy(user_col, "_bucket")
        .orderBy(ts)
        .rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    local = flagged.withColumn("_cnt_in", F.sum("_is_marker").over(within)).withColumn(
        "_next_in", F.min("_marker_ts").over(within)
    )
    # One small row per (user, bucket): what the later buckets contribute.
    later = Window.partitionBy(user_col).orderBy(F.desc("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = (
        flagged.groupBy(user_col, "_bucket")
        .agg(F.sum("_is_marker").alias("_cnt"), F.min("_marker_ts").alias("_first"))
        .select(
            user_col,
            "_bucket",
            F.coalesce(F.sum("_cnt").over(later), F.lit(0)).alias("_cnt_later"),
            F.min("_first").over(later).alias("_first_later"),
        )
    )
    return (
        local.join(summary, on=[user_col, "_bucket"], how="inner")
        .withColumn("markers_after", (F.col("_cnt_in") + F.col("_cnt_later")).cast("bigint"))
        .withColumn("next_marker_ts", F.coalesce(F.col("_next_in"), F.col("_first_later")))
        .drop("_bucket", "_is_marker", "_marker_ts", "_cnt_in", "_next_in", "_cnt_later", "_first_later")
    )


def event_phase(
    df: DataFrame, user_col: str, ts_col: str, is_marker: Column, bucket_ms: int | None = None
) -> DataFrame:
    """Tag each event with the number of the user's markers at or after it (0 = after the last)."""
    tagged = markers_at_or_after(df, user_col, ts_col, is_marker, bucket_ms)
    return tagged.withColumnRenamed("markers_after", "phase").drop("next_marker_ts")


def events_between_markers(
    df: DataFrame,
    user_col: str,
    ts_col: str,
    is_event: Column,
    is_marker: Column,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Average number of events per segment between a user's markers.

    A segment is the run of a user's events closed by the same next marker (a
    marker at the event's own instant closes it); segments without events are
    not counted.  Returns one row: ``segments`` and ``avg_events``.
    """
    rows = df.where(is_event | is_marker).withColumn("_is_event", is_event)
    tagged = markers_at_or_after(rows, user_col, ts_col, is_marker, bucket_ms)
    events = tagged.where(F.col("_is_event")).select(
        user_col, F.coalesce(F.col("next_marker_ts"), F.lit(2**63 - 1)).alias("_closer")
    )
    per_segment = events.groupBy(user_col, "_closer").agg(F.count(F.lit(1)).alias("_n"))
    return per_segment.agg(
        F.count(F.lit(1)).alias("segments"),
        (F.sum("_n") / F.count(F.lit(1))).cast("double").alias("avg_events"),
    )


def number_runs(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the 1-based number of each row's run of equal ``value`` within ``keys``, in ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    changed = ~F.col(value).eqNullSafe(F.lag(value).over(window)) | (F.row_number().over(window) == 1)
    flagged = df.withColumn("_changed", changed.cast("int"))
    return flagged.withColumn(name, F.sum("_changed").over(window).cast("int")).drop("_changed")


def value_periods(df: DataFrame, user_col: str, ts_col: str, tie_break: list[str], value: str) -> DataFrame:
    """Longest runs of consecutive events at one ``value`` per user.

    Returns ``(user, period, value, first_ts, next_ts, events)``; ``next_ts`` is the
    start of the user's next period.  Runs are found within each (user, bucket)
    first, so that only one row per run, not per event, is ordered by user.
    """
    width = bucket_width(df, user_col, ts_col)
    cut = df.withColumn("_bucket", F.floor(F.col(ts_col) / F.lit(width)))
    parts = (
        number_runs(cut, [user_col, "_bucket"], [ts_col, *tie_break, value], value, "_run")
        .groupBy(user_col, "_bucket", "_run", value)
        .agg(F.min(ts_col).alias("first_ts"), F.count(F.lit(1)).alias("events"))
    )
    periods = (
        number_runs(parts, [user_col], ["_bucket", "_run"], value, "period")
        .groupBy(user_col, "period", value)
        .agg(F.min("first_ts").alias("first_ts"), F.sum("events").alias("events"))
    )
    following = F.lead("first_ts").over(Window.partitionBy(user_col).orderBy("period"))
    return periods.select(user_col, "period", value, "first_ts", following.alias("next_ts"), "events")
