"""Music-app clickstream analysis over the raw event log (``play_log``).

A play is an event on page ``NextSong``; ``Home`` visits and ``Submit
Downgrade`` submissions mark points in a user's history.  All answers are
aggregates computed on the cluster; nothing is collected per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lakeworks.functions.text import normalize_text
from lakeworks.functions.time import epoch_ms_hour
from lakeworks.operators.sessions import event_phase, events_between_markers
from lakeworks.sources.sinks import external_table, find_partitions
from lakeworks.sources.tables import PLAY_LOG, read_table

PLAY_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_log").where(F.col("page") == PLAY_PAGE)


def plays_between_home_visits(spark: SparkSession, root: str) -> DataFrame:
    """Average number of songs played between visits to the home page.

    All user ids take part, the blank (logged-out) id as one user.  A play
    belongs to the segment closed by the user's next Home visit at or after it.
    """
    log = read_table(spark, root, "play_log").select("userId", "ts", "page")
    out = events_between_markers(
        log, "userId", "ts", is_event=F.col("page") == PLAY_PAGE, is_marker=F.col("page") == HOME_PAGE
    )
    return out.select("segments", F.col("avg_events").alias("avg_plays"))


ARCHIVE = "logs.event_archive"


def open_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Register the event archive, a folder ``event_date=<yyyy-MM-dd>`` of Parquet files per UTC day, as one table."""
    spark.sql("CREATE DATABASE IF NOT EXISTS logs")
    spark.sql(f"DROP TABLE IF EXISTS {ARCHIVE}")  # the entry only: the files lie outside the catalog
    days = StructType([*PLAY_LOG.fields, StructField("event_date", DateType())])
    return external_table(spark, ARCHIVE, days, folder, partitioned_by=["event_date"])


def archived_activity(spark: SparkSession) -> DataFrame:
    """Events, plays and known users per day of the archive, days included that arrived after it was registered."""
    return find_partitions(spark, ARCHIVE).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"),
    )


ARCHIVED_ACTIVITY_SQL = """
SELECT epoch_ms(ts)::DATE AS event_date, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT userId) FILTER (WHERE userId <> '') AS users
FROM play_log GROUP BY event_date
"""
PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH later AS (
  SELECT play.userId AS listener, (
    SELECT count(*) FROM play_log AS visit
    WHERE visit.page = 'Home' AND visit.userId = play.userId AND visit.ts >= play.ts) AS visits
  FROM play_log AS play WHERE play.page = 'NextSong')
SELECT count(DISTINCT (listener, visits))::BIGINT AS segments,
  count(*)::DOUBLE / nullif(count(DISTINCT (listener, visits)), 0) AS avg_plays
FROM later
"""


def hourly_plays(spark: SparkSession, root: str) -> DataFrame:
    """Number of plays per UTC hour of day."""
    return (
        _plays(spark, root)
        .groupBy(epoch_ms_hour(F.col("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


HOURLY_PLAYS_SQL = """
SELECT CAST(((ts // 3600000) % 24 + 24) % 24 AS INTEGER) AS hour, count(*)::BIGINT AS plays
FROM play_log WHERE page = 'NextSong' GROUP BY 1
"""


def downgrade_phase(spark: SparkSession, root: str) -> DataFrame:
    """Each valid event with the number of the user's downgrade submissions at or after it."""
    valid = (
        read_table(spark, root, "play_log")
        .where(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("sessionId").isNotNull())
        .select("userId", "firstName", "ts", "page", "level")
    )
    tagged = event_phase(valid, "userId", "ts", F.col("page") == DOWNGRADE_PAGE)
    return tagged.select("userId", "firstName", "ts", "page", "level", "phase")


DOWNGRADE_PHASE_SQL = """
SELECT userId, firstName, ts, page, level,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
         PARTITION BY userId ORDER BY ts DESC
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS phase
FROM play_log
WHERE userId IS NOT NULL AND userId <> '' AND sessionId IS NOT NULL
"""


def pages_not_visited_by_blank_user(spark: SparkSession, root: str) -> DataFrame:
    """Pages never visited under the empty-string (logged-out) user id."""
    log = read_table(spark, root, "play_log")
    return (
        log.groupBy("page")
        .agg(F.max(F.coalesce(F.col("userId") == "", F.lit(False))).alias("_blank"))
        .where(~F.col("_blank"))
        .select("page")
    )


PAGES_NOT_VISITED_BY_BLANK_USER_SQL = """
SELECT DISTINCT page FROM play_log
EXCEPT
SELECT DISTINCT page FROM play_log WHERE userId = ''
"""


def distinct_users_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct known users seen with each gender."""
    log = read_table(spark, root, "play_log")
    return (
        log.where(F.col("gender").isNotNull() & F.col("userId").isNotNull() & (F.col("userId") != ""))
        .groupBy("gender")
        .agg(F.count_distinct("userId").alias("users"))
    )


DISTINCT_USERS_BY_GENDER_SQL = """
SELECT gender, count(DISTINCT userId)::BIGINT AS users FROM play_log
WHERE gender IS NOT NULL AND userId IS NOT NULL AND userId <> '' GROUP BY gender
"""


def top_artist(spark: SparkSession, root: str) -> DataFrame:
    """The most played artist; ties go to the name that sorts first."""
    counts = (
        _plays(spark, root)
        .where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("playcount"))
    )
    return counts.orderBy(F.desc("playcount"), F.asc("artist")).limit(1)


TOP_ARTIST_SQL = """
SELECT artist, count(*)::BIGINT AS playcount FROM play_log
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist ORDER BY playcount DESC, artist ASC LIMIT 1
"""


def normalized_song_titles(spark: SparkSession, root: str) -> DataFrame:
    """Play counts per lower-cased, white-space-normalized song title."""
    log = read_table(spark, root, "play_log").where(F.col("song").isNotNull())
    return log.groupBy(normalize_text(F.col("song")).alias("title_norm")).agg(
        F.count(F.lit(1)).alias("plays")
    )


_RE2_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

NORMALIZED_SONG_TITLES_SQL = f"""
SELECT lower(regexp_replace(regexp_replace(song, '^{_RE2_WS}+|{_RE2_WS}+$', '', 'g'),
                            '{_RE2_WS}+', ' ', 'g')) AS title_norm,
       count(*)::BIGINT AS plays
FROM play_log WHERE song IS NOT NULL GROUP BY 1
"""


def approx_play_length_quantiles(
    spark: SparkSession, root: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles of play length with an exact count.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    its memory does not grow with the log; the rank error is at most n/accuracy.
    """
    lengths = _plays(spark, root).where(F.col("length").isNotNull() & ~F.isnan("length"))
    q = F.percentile_approx("length", [0.25, 0.5, 0.75], accuracy)
    return lengths.agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
