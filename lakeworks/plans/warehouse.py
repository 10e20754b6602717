"""Star-schema warehouse load: staging, a song-play fact, four dimensions and checks.

Raw event-log rows are staged into a typed, lower-case table; song metadata
into another.  The fact keeps each play with its whole-second start time, a
surrogate key and the song and artist ids found by exact title, artist name
and whole-number duration.  Dimensions are distinct projections.  Every table
is published only when fully written, so a failed load never leaves it empty.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.keys import surrogate_key
from lakeworks.functions.time import epoch_ms_date, epoch_ms_text, epoch_ms_to_timestamp
from lakeworks.operators.profile import column_fill
from lakeworks.operators.quality import Check, constraint_violations, null_count, run_checks
from lakeworks.operators.relational import register_sql_function, register_vectorized_function, row_counts, sql_query
from lakeworks.operators.sessions import value_periods
from lakeworks.sources.sinks import conform, publish, publish_partition, stage_json
from lakeworks.sources.tables import PLAY_LOG, read_table

DATABASE = "warehouse"
WHOLE = "decimal(18,0)"
LOAD_MODES = ("append", "delete-load", "truncate")
# Songs of one artist that a song title is compared with in one row.
TITLES_AT_ONCE = 200

# Declared layout of the seven warehouse tables (names and types as loaded).
TABLE_DDL = {
    "staging_events": "artist string, auth string, firstname string, gender string, iteminsession bigint, "
    "lastname string, length decimal(18,0), level string, location string, method string, page string, "
    "registration decimal(18,0), sessionid bigint, song string, status int, ts bigint, useragent string, userid bigint",
    "staging_songs": "num_songs int, artist_id string, artist_name string, artist_latitude decimal(18,0), "
    "artist_longitude decimal(18,0), artist_location string, song_id string, title string, duration decimal(18,0), year int",
    "songplays": "playid string, start_time timestamp, userid bigint, level string, songid string, artistid string, "
    "sessionid bigint, location string, user_agent string",
    "users": "userid bigint, first_name string, last_name string, gender string, level string",
    "songs": "songid string, title string, artistid string, year int, duration decimal(18,0)",
    "artists": "artistid string, name string, location string, lattitude decimal(18,0), longitude decimal(18,0)",
    "time": "start_time timestamp, hour int, day int, week int, month string, year int, weekday string",
}


def _whole(col: str):
    """Round a double to a whole number, halves away from zero, as DECIMAL(18,0)."""
    return F.round(F.col(col), 0).try_cast(WHOLE)


def stage_events(log: DataFrame) -> DataFrame:
    """Type the raw event log into the staging layout (lower-case names, whole-number decimals)."""
    return log.select(
        F.col("artist"), F.col("auth"), F.col("firstName").alias("firstname"), F.col("gender"),
        F.col("itemInSession").cast("bigint").alias("iteminsession"), F.col("lastName").alias("lastname"),
        _whole("length").alias("length"), F.col("level"), F.col("location"), F.col("method"), F.col("page"),
        F.col("registration").cast("double").try_cast(WHOLE).alias("registration"),
        F.col("sessionId").cast("bigint").alias("sessionid"), F.col("song"),
        F.col("status").try_cast("int").alias("status"), F.col("ts").cast("bigint").alias("ts"),
        F.col("userAgent").alias("useragent"), F.col("userId").try_cast("bigint").alias("userid"),
    )


def stage_songs(songs: DataFrame) -> DataFrame:
    """Type raw song metadata into the staging layout."""
    return songs.select(
        F.col("num_songs").try_cast("int").alias("num_songs"), "artist_id", "artist_name",
        _whole("artist_latitude").alias("artist_latitude"), _whole("artist_longitude").alias("artist_longitude"),
        "artist_location", "song_id", "title", _whole("duration").alias("duration"), "year",
    )


def songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows: plays with start time, surrogate key and matched song and artist ids.

    The song side is reduced to distinct match keys with their ids first, so
    repeated catalog rows never multiply plays; an unmatched play keeps null ids.
    """
    plays = events.where(F.col("page") == "NextSong")
    keys = songs.select(
        F.col("title").alias("_song"), F.col("artist_name").alias("_artist"), F.col("duration").alias("_length"),
        F.col("song_id").alias("songid"), F.col("artist_id").alias("artistid"),
    ).distinct()
    matched = plays.join(
        keys,
        (plays["song"] == keys["_song"]) & (plays["artist"] == keys["_artist"]) & (plays["length"] == keys["_length"]),
        "left",
    )
    return matched.select(
        surrogate_key(F.col("sessionid"), epoch_ms_text(F.col("ts"))).alias("playid"),
        epoch_ms_to_timestamp(F.col("ts")).alias("start_time"),
        "userid", "level", "songid", "artistid", "sessionid", "location",
        F.col("useragent").alias("user_agent"),
    )


def users(events: DataFrame) -> DataFrame:
    """Distinct (user, name, gender, level) of plays with a known user."""
    return (
        events.where((F.col("page") == "NextSong") & F.col("userid").isNotNull())
        .select("userid", F.col("firstname").alias("first_name"), F.col("lastname").alias("last_name"), "gender", "level")
        .distinct()
    )


def songs_dim(songs: DataFrame) -> DataFrame:
    """Distinct (song id, title, artist id, year, whole-number duration) of the staged songs."""
    return songs.select(
        F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"), "year", "duration"
    ).distinct()


def artists_dim(songs: DataFrame) -> DataFrame:
    """Distinct (artist id, name, location, whole-number coordinates) of the staged songs."""
    return songs.select(
        F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"), F.col("artist_latitude").alias("lattitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_dim(facts: DataFrame) -> DataFrame:
    """Calendar parts (UTC) of every distinct start time; ISO weeks, Sunday is weekday 0."""
    starts = facts.select("start_time").distinct()
    ms = F.unix_seconds(F.col("start_time")) * 1000
    day = epoch_ms_date(ms)
    return starts.select(
        "start_time",
        F.pmod(F.floor(F.unix_seconds(F.col("start_time")) / 3600), F.lit(24)).cast("int").alias("hour"),
        F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week"),
        F.month(day).cast("string").alias("month"),
        F.year(day).alias("year"),
        (F.dayofweek(day) - 1).cast("string").alias("weekday"),
    )


def declared_schema(table: str) -> T.StructType:
    """The declared schema of one of the seven warehouse tables."""
    return T.StructType.fromDDL(TABLE_DDL[table])


def create_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Drop and create the seven warehouse tables, empty, from their declared schemas.

    Every table gets a fresh folder.  The files of a dropped one stay where they are, so
    a reader that has opened it can finish.
    """
    return {name: publish(spark.createDataFrame([], declared_schema(name)), database, name) for name in TABLE_DDL}


def load_table(df: DataFrame, table: str, mode: str, database: str = DATABASE) -> DataFrame:
    """Load a warehouse table in mode ``append``, ``delete-load`` or ``truncate``.

    Rows are cast to the table's declared schema.  Both clearing modes replace
    the table with ``df``; ``append`` adds rows to an existing table (creating
    it when absent).  Any other mode raises.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    if table in TABLE_DDL:
        df = conform(df, declared_schema(table))
    spark = df.sparkSession
    name = f"{database}.{table}"
    if mode == "append" and spark.catalog.tableExists(name):
        df.write.insertInto(name, overwrite=False)
        spark.sql(f"REFRESH TABLE {name}")
        return spark.table(name)
    return publish(df, database, table)


def _staged(spark: SparkSession, root: str):
    return stage_events(read_table(spark, root, "play_log")), stage_songs(read_table(spark, root, "song_catalog"))


def staging_events(spark: SparkSession, root: str) -> DataFrame:
    """Replace the staged event table."""
    return publish(stage_events(read_table(spark, root, "play_log")), DATABASE, "staging_events")


def staging_songs(spark: SparkSession, root: str) -> DataFrame:
    """Replace the staged song table."""
    return publish(stage_songs(read_table(spark, root, "song_catalog")), DATABASE, "staging_songs")


def stage_events_for_date(spark: SparkSession, root: str, run_date: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Stage one UTC day of the event log into its own partition (for backfills).

    The date filter is on the raw ``ts`` range, so the Parquet scan skips row
    groups outside the day; rerunning a date repoints only that partition.
    """
    start = int(dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    log = read_table(spark, root, "play_log").where(
        (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + 86_400_000))
    )
    day = stage_events(log).withColumn("ds", F.lit(run_date))
    table = publish_partition(day, DATABASE, "staging_events_by_date", "ds", [run_date])
    return table.where(F.col("ds") == F.lit(run_date)).select(*day.columns)


def songplays_fact(spark: SparkSession, root: str) -> DataFrame:
    """Replace the song-play fact: plays with start time, surrogate key and matched song and artist ids."""
    events, songs = _staged(spark, root)
    return publish(songplays(events, songs), DATABASE, "songplays")


def songplays_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """How many plays found their song and artist in the catalog: plays, matched, unmatched, match_rate.

    A play with several catalog matches counts once; unmatched plays are those
    whose title, artist and whole-number length match no staged song.
    """
    events, songs = _staged(spark, root)
    plays = events.where(F.col("page") == "NextSong")
    keys = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct()
    matched_flag = plays.join(keys.withColumn("_m", F.lit(True)), ["song", "artist", "length"], "left")
    return matched_flag.agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("_m").isNotNull()).alias("matched"),
        F.count_if(F.col("_m").isNull()).alias("unmatched"),
    ).select("plays", "matched", "unmatched", F.try_divide(F.col("matched").cast("double"), F.col("plays")).alias("match_rate"))


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """(artist, song, length, plays) of the plays that match no staged song by title, artist and length."""
    keys = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    missed = events.where(F.col("page") == "NextSong").join(keys, ["song", "artist", "length"], "left_anti")
    return missed.groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("plays"))


def closest_titles(missed: DataFrame, songs: DataFrame) -> DataFrame:
    """``missed`` (artist, song, length, plays) with what the catalog has of the artist.

    Adds ``known`` (the artist is there), ``titled`` (so is the title) and ``best``, the closest song.
    An artist's songs are compared in slices of about ``TITLES_AT_ONCE``: each comparison
    stays inside one row, and the slices of a large catalog spread over the cluster.
    """
    # of songs with the same title and duration only the first id can be suggested
    catalog = songs.where(F.col("artist_name").isNotNull()).groupBy(F.col("artist_name").alias("artist"), "title", "duration").agg(
        F.min(F.struct("song_id")).alias("first"))
    sizes = catalog.groupBy("artist").agg(F.ceil(F.count(F.lit(1)) / TITLES_AT_ONCE).cast("int").alias("slices"))
    slices = catalog.join(sizes, "artist").groupBy("artist", F.expr("pmod(xxhash64(title, duration), slices)").cast("int").alias("slice")).agg(
        F.collect_list(F.struct("title", "duration", "first.song_id")).alias("own"))
    spread = missed.join(sizes, "artist", "left").withColumn("slice", F.explode(F.expr("sequence(0, coalesce(slices, 1) - 1)")))
    # an unknown duration is further away than any other
    best = F.expr("""array_min(transform(own, s -> if(song is null or s.title is null, null, struct(
        levenshtein(song, s.title) as distance, length is not null and s.duration is null as unknown,
        abs(s.duration - length) as apart, s.song_id as song_id))))""")
    return spread.join(slices, ["artist", "slice"], "left").select(
        "artist", "song", "length", "plays", F.col("slices").isNotNull().alias("known"),
        F.expr("coalesce(exists(own, s -> s.title = song), false)").alias("titled"), best.alias("best"),
    ).groupBy("artist", "song", "length", "plays", "known").agg(F.bool_or("titled").alias("titled"), F.min("best").alias("best"))


def unmatched_play_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Why song plays find no catalog song, and the closest title of the same artist.

    Titles are compared by edit distance; ties go to the closer duration, then to the first id.
    """
    events, songs = _staged(spark, root)
    reason = F.when(~F.col("known"), "unknown_artist").when(~F.col("titled"), "unknown_title").otherwise("length_differs")
    return closest_titles(unmatched_plays(events, songs), songs).select(
        "artist", "song", "length", "plays", reason.alias("reason"),
        F.col("best.song_id").alias("suggested_song_id"), F.col("best.distance").alias("distance"))


def fold_text(texts: pd.Series) -> pd.Series:
    """Letters and digits only, without accents and case: ``"Beyoncé - Déjà Vu!"`` becomes ``"beyonce deja vu"``."""
    plain = texts.str.normalize("NFKD").str.replace(r"[\u0300-\u036f]", "", regex=True).str.casefold()
    return plain.str.replace(r"[\W_]+", " ", regex=True).str.strip()


FOLDED_MATCHES = """
SELECT missed.artist, missed.song, missed.plays, min(songs.song_id) AS songid
FROM (SELECT artist, song, plays, folded(artist) AS artist_key, folded(song) AS song_key FROM missed_songs) AS missed
JOIN (SELECT song_id, folded(artist_name) AS artist_key, folded(title) AS song_key
      FROM (SELECT DISTINCT song_id, artist_name, title FROM catalog_songs)) AS songs
  ON missed.artist_key = songs.artist_key AND missed.song_key = songs.song_key
WHERE missed.song_key <> ''
GROUP BY missed.artist, missed.song, missed.plays
"""


def folded_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Songs played under a spelling that the catalog lacks, matched without accents, case and punctuation.

    SQL has no function that strips accents, so one is registered that works on whole Arrow
    batches; it sees each distinct song once.
    """
    spark = events.sparkSession
    titles = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    missed = events.where(F.col("page") == "NextSong").join(titles, ["song", "artist"], "left_anti")
    missed = missed.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    register_vectorized_function(spark, "folded", fold_text, "string")
    return sql_query(spark, FOLDED_MATCHES, {"missed_songs": missed, "catalog_songs": songs})


def songplays_folded_matches(spark: SparkSession, root: str) -> DataFrame:
    """Plays that would find their song if accents, case and punctuation did not count."""
    return folded_matches(*_staged(spark, root))


def users_dimension(spark: SparkSession, root: str, mode: str = "delete-load") -> DataFrame:
    """Load the users dimension (distinct user, name, gender and level of plays) in the given mode."""
    events, _ = _staged(spark, root)
    return load_table(users(events), "users", mode)


def songs_dimension(spark: SparkSession, root: str, mode: str = "delete-load") -> DataFrame:
    """Load the songs dimension (distinct staged song rows) in the given mode."""
    _, songs = _staged(spark, root)
    return load_table(songs_dim(songs), "songs", mode)


def artists_dimension(spark: SparkSession, root: str, mode: str = "delete-load") -> DataFrame:
    """Load the artists dimension (distinct staged artist rows) in the given mode."""
    _, songs = _staged(spark, root)
    return load_table(artists_dim(songs), "artists", mode)


def time_dimension(spark: SparkSession, root: str, mode: str = "delete-load") -> DataFrame:
    """Load the time dimension: calendar parts of every distinct play start time."""
    events, songs = _staged(spark, root)
    return load_table(time_dim(songplays(events, songs)), "time", mode)


def quality_checks(tables: dict[str, DataFrame]) -> list[Check]:
    """The load's checks: no null key in the fact and the dimensions."""
    return [
        Check("songplays_playid_null", null_count(tables["songplays"], "playid")),
        Check("users_userid_null", null_count(tables["users"], "userid")),
        Check("songs_songid_null", null_count(tables["songs"], "songid")),
        Check("artists_artistid_null", null_count(tables["artists"], "artistid")),
    ]


def _loaded_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    events, songs = _staged(spark, root)
    facts = songplays(events, songs)
    return {
        "songplays": facts, "users": users(events), "songs": songs_dim(songs),
        "artists": artists_dim(songs), "time": time_dim(facts),
    }


def warehouse_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Run the load's data-quality checks; raises after reporting if any fails."""
    return run_checks(spark, quality_checks(_loaded_tables(spark, root)))


TEXT_LIMITS = {
    "songplays": {"playid": 32, "level": 256, "songid": 256, "artistid": 256, "location": 256, "user_agent": 256},
    "users": {"first_name": 256, "last_name": 256, "gender": 256, "level": 256},
    "songs": {"songid": 256, "title": 512, "artistid": 256},
    "artists": {"artistid": 256, "name": 512, "location": 512},
    "time": {"month": 256, "weekday": 256},
}
PRIMARY_KEYS = {"songplays": ["playid"], "users": ["userid"], "songs": ["songid"], "time": ["start_time"]}
NOT_NULL = {
    "songplays": ["playid", "start_time", "userid"], "users": ["userid"], "songs": ["songid"],
    "artists": ["artistid"], "time": ["start_time"],
}


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, not-null and byte-length violations of every loaded table, one pass per table."""
    parts = [
        constraint_violations(
            name, df, PRIMARY_KEYS.get(name, []), NOT_NULL.get(name, []), TEXT_LIMITS.get(name, {})
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def warehouse_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Report schema-constraint violations in the loaded tables."""
    return constraint_report(_loaded_tables(spark, root))


def _load(spark: SparkSession, root: str, database: str, mode: str) -> dict[str, DataFrame]:
    """Load all seven tables, each from the stored ones before it."""
    tables: dict[str, DataFrame] = {}

    def load(table: str, rows: DataFrame) -> None:
        tables[table] = load_table(rows, table, mode, database)

    load("staging_events", stage_events(read_table(spark, root, "play_log")))
    load("staging_songs", stage_songs(read_table(spark, root, "song_catalog")))
    load("songplays", songplays(tables["staging_events"], tables["staging_songs"]))
    load("users", users(tables["staging_events"]))
    load("songs", songs_dim(tables["staging_songs"]))
    load("artists", artists_dim(tables["staging_songs"]))
    load("time", time_dim(tables["songplays"]))
    return tables


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Stage both inputs, load the fact and four dimensions, check, report table sizes.

    Each step reads the published output of the one before it; the checks run
    before the counts are reported, and a failed check stops the load.  A table
    keeps its former version until the new one is complete, so a load that fails
    at any step leaves no table empty or cut short.
    """
    tables = _load(spark, root, DATABASE, "delete-load")
    run_checks(spark, quality_checks(tables))
    counts = row_counts(tables, "table_name").collect()
    return spark.createDataFrame([tuple(r) for r in counts], "table_name string, row_count bigint")


def warehouse_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Create the warehouse anew from its declared schemas, load it and describe every column.

    The tables live in a database of their own, apart from the warehouse that reports read.
    A required column may still hold nulls, which are counted here.
    """
    database = "warehouse_dictionary"
    create_tables(spark, database)
    tables = _load(spark, root, database, "append")
    declared = spark.createDataFrame([
        (table, field.name, position, field.dataType.simpleString().upper(), field.name in NOT_NULL.get(table, []))
        for table in TABLE_DDL for position, field in enumerate(declared_schema(table).fields, 1)
    ], "table_name string, column_name string, position int, data_type string, required boolean")
    filled = [column_fill(rows).withColumn("table_name", F.lit(table)) for table, rows in tables.items()]
    return declared.join(reduce(DataFrame.unionByName, filled), ["table_name", "column_name"], "left").select(
        *declared.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("null_rows", "distinct_values")])


def warehouse_append_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Rows per id after loading the users, songs and artists dimensions twice in append mode.

    Append adds every row again, so a rerun doubles each id; the tables live in a
    database of their own, apart from the warehouse that reports read.
    """
    database = "warehouse_append"
    events, songs = _staged(spark, root)
    loads = {"users": (users(events), "userid"), "songs": (songs_dim(songs), "songid"), "artists": (artists_dim(songs), "artistid")}
    counts = []
    for table, (rows, key) in loads.items():
        publish(spark.createDataFrame([], declared_schema(table)), database, table)
        for _ in range(2):
            loaded = load_table(rows, table, "append", database)
        counts.append(
            loaded.groupBy(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("id"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per period that a user spent at one subscription level, with the plays in it."""
    events, _ = _staged(spark, root)
    known = events.where((F.col("page") == "NextSong") & F.col("userid").isNotNull())
    periods = value_periods(
        known.select("userid", "ts", "sessionid", "iteminsession", "level"), "userid", "ts", ["sessionid", "iteminsession"], "level"
    )
    return periods.select(
        "userid", "period", "level", epoch_ms_to_timestamp(F.col("first_ts")).alias("valid_from"),
        epoch_ms_to_timestamp(F.col("next_ts")).alias("valid_to"), F.col("events").alias("plays"),
    )


LISTENING_REPORT = f"""
SELECT plays.artistid, plays.weekday, names.name, plays.plays, plays.listeners
FROM (
  SELECT fact.artistid, day.weekday, count(*) AS plays, count(DISTINCT fact.userid) AS listeners
  FROM {DATABASE}.songplays AS fact JOIN {DATABASE}.time AS day ON fact.start_time = day.start_time
  WHERE in_catalog(fact.artistid)
  GROUP BY fact.artistid, day.weekday) AS plays
LEFT JOIN (SELECT artistid, min(name) AS name FROM {DATABASE}.artists GROUP BY artistid) AS names
  ON plays.artistid = names.artistid
"""


def warehouse_listening_report(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per artist and weekday, asked in SQL over the loaded warehouse tables.

    The query calls ``in_catalog``, a scalar function registered for it: whether a
    play was matched to a catalog artist.
    """
    events, songs = _staged(spark, root)
    facts = load_table(songplays(events, songs), "songplays", "delete-load")
    load_table(time_dim(facts), "time", "delete-load")
    load_table(artists_dim(songs), "artists", "delete-load")
    register_sql_function(spark, "in_catalog", "artist STRING", "BOOLEAN", "artist IS NOT NULL")
    return spark.sql(LISTENING_REPORT)


def backfill(spark: SparkSession, log_dir: str, songs: DataFrame) -> DataFrame:
    """Load an event log kept as one folder of JSON lines per date (``ds=yyyy-MM-dd``), date by date.

    Each run replaces the staging table with its own date's events and appends
    their plays to the fact table, which starts empty.  Returns per date the staged
    events, the plays appended and the fact table's size after it.  Only the list of
    dates and two counts a date reach the driver.
    """
    database = "warehouse_backfill"
    catalog = publish(songs, database, "staging_songs")
    publish(spark.createDataFrame([], declared_schema("songplays")), database, "songplays")
    paths = [f"$.{name}" for name in PLAY_LOG.names]
    days = [r.ds for r in spark.read.text(log_dir).select(F.col("ds").cast("date").alias("ds")).distinct().orderBy("ds").collect()]
    staged = []
    for day in days:
        log = stage_json(spark, f"{log_dir}/ds={day}", PLAY_LOG, paths)
        events = load_table(stage_events(log), "staging_events", "truncate", database)
        facts = load_table(songplays(events, catalog), "songplays", "append", database)
        staged.append((day, events.count()))
    if not staged:
        return spark.createDataFrame([], "ds date, staged_events bigint, songplays bigint, fact_rows bigint")
    # a play carries its own date, so one pass over the finished table tells what each run appended
    appended = dict(facts.groupBy(epoch_ms_date(F.unix_seconds("start_time") * 1000)).count().collect())
    report, total = [], 0
    for day, events_of_day in staged:
        total += appended.get(day, 0)
        report.append((day, events_of_day, appended.get(day, 0), total))
    return spark.createDataFrame(report, "ds date, staged_events bigint, songplays bigint, fact_rows bigint")


_STAGING_EVENTS_SELECT = """
SELECT artist, auth, firstName AS firstname, gender, itemInSession::BIGINT AS iteminsession,
  lastName AS lastname, CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
  CAST(round(registration::DOUBLE) AS DECIMAL(18,0)) AS registration, sessionId::BIGINT AS sessionid,
  song, status::INTEGER AS status, ts::BIGINT AS ts, userAgent AS useragent,
  TRY_CAST(userId AS BIGINT) AS userid
FROM play_log
"""
_STAGING_SONGS_SELECT = """
SELECT num_songs::INTEGER AS num_songs, artist_id, artist_name,
  CAST(round(artist_latitude) AS DECIMAL(18,0)) AS artist_latitude,
  CAST(round(artist_longitude) AS DECIMAL(18,0)) AS artist_longitude,
  artist_location, song_id, title, CAST(round(duration) AS DECIMAL(18,0)) AS duration, year
FROM song_catalog
"""
STAGING_EVENTS_SQL = _STAGING_EVENTS_SELECT
STAGING_SONGS_SQL = _STAGING_SONGS_SELECT
STAGE_EVENTS_FOR_DATE_SQL = f"""
SELECT *, DATE '2021-01-01' AS ds FROM ({_STAGING_EVENTS_SELECT}) e
WHERE ts >= 1609459200000 AND ts < 1609545600000
"""
_FACT_CTE = f"""
WITH se AS ({_STAGING_EVENTS_SELECT}), ss AS ({_STAGING_SONGS_SELECT}),
keys AS (SELECT DISTINCT title, artist_name, duration, song_id, artist_id FROM ss),
fact AS (
  SELECT md5(CAST(se.sessionid AS VARCHAR) || strftime(make_timestamp((se.ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS playid,
    make_timestamp((se.ts // 1000) * 1000000) AS start_time, se.userid, se.level,
    keys.song_id AS songid, keys.artist_id AS artistid, se.sessionid, se.location, se.useragent AS user_agent
  FROM se LEFT JOIN keys ON se.song = keys.title AND se.artist = keys.artist_name AND se.length = keys.duration
  WHERE se.page = 'NextSong'
)
"""
SONGPLAYS_FACT_SQL = _FACT_CTE + "SELECT * FROM fact"
USERS_DIMENSION_SQL = f"""
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM ({_STAGING_EVENTS_SELECT}) e WHERE page = 'NextSong' AND userid IS NOT NULL
"""
SONGS_DIMENSION_SQL = f"""
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration FROM ({_STAGING_SONGS_SELECT}) s
"""
ARTISTS_DIMENSION_SQL = f"""
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
  artist_latitude AS lattitude, artist_longitude AS longitude FROM ({_STAGING_SONGS_SELECT}) s
"""
TIME_DIMENSION_SQL = _FACT_CTE + """
SELECT DISTINCT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
  weekofyear(start_time)::INTEGER AS week, CAST(month(start_time) AS VARCHAR) AS month,
  year(start_time)::INTEGER AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM fact
"""
WAREHOUSE_QUALITY_CHECKS_SQL = _FACT_CTE + f"""
SELECT 'songplays_playid_null' AS check_name, count(*) FILTER (WHERE playid IS NULL)::BIGINT AS actual,
  0::BIGINT AS expected, count(*) FILTER (WHERE playid IS NULL) = 0 AS passed FROM fact
UNION ALL SELECT 'users_userid_null', 0, 0, true
UNION ALL SELECT 'songs_songid_null', count(*) FILTER (WHERE song_id IS NULL), 0,
  count(*) FILTER (WHERE song_id IS NULL) = 0 FROM song_catalog
UNION ALL SELECT 'artists_artistid_null', count(*) FILTER (WHERE artist_id IS NULL), 0,
  count(*) FILTER (WHERE artist_id IS NULL) = 0 FROM song_catalog
"""
WAREHOUSE_LOAD_SQL = _FACT_CTE + f"""
SELECT 'staging_events' AS table_name, count(*)::BIGINT AS row_count FROM play_log
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'songplays', count(*) FROM fact
UNION ALL SELECT 'users', count(*) FROM ({USERS_DIMENSION_SQL}) u
UNION ALL SELECT 'songs', count(*) FROM ({SONGS_DIMENSION_SQL}) s
UNION ALL SELECT 'artists', count(*) FROM ({ARTISTS_DIMENSION_SQL}) a
UNION ALL SELECT 'time', count(DISTINCT start_time) FROM fact
"""


def _constraint_sql() -> str:
    sources = {
        "songplays": "fact",
        "users": f"({USERS_DIMENSION_SQL})",
        "songs": f"({SONGS_DIMENSION_SQL})",
        "artists": f"({ARTISTS_DIMENSION_SQL})",
        "time": "(SELECT DISTINCT start_time, CAST(month(start_time) AS VARCHAR) AS month, "
        "CAST(dayofweek(start_time) AS VARCHAR) AS weekday FROM fact)",
    }
    parts = []
    for table, src in sources.items():
        for c in PRIMARY_KEYS.get(table, []):
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'primary_key' AS rule, "
                         f"(count(*) - count(DISTINCT {c}))::BIGINT AS violations FROM {src} t")
        for c in NOT_NULL.get(table, []):
            parts.append(f"SELECT '{table}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {src} t")
        for c, limit in TEXT_LIMITS.get(table, {}).items():
            parts.append(f"SELECT '{table}', '{c}', 'max_length', count(*) FILTER (WHERE strlen({c}) > {limit}) FROM {src} t")
    return _FACT_CTE + " UNION ALL ".join(parts)


WAREHOUSE_CONSTRAINT_REPORT_SQL = _constraint_sql()

SONGPLAYS_MATCH_RATE_SQL = f"""
WITH se AS ({_STAGING_EVENTS_SELECT}), ss AS ({_STAGING_SONGS_SELECT}),
keys AS (SELECT DISTINCT title, artist_name, duration FROM ss),
p AS (SELECT se.song, se.artist, se.length, EXISTS (SELECT 1 FROM keys k WHERE k.title = se.song
        AND k.artist_name = se.artist AND k.duration = se.length) AS m FROM se WHERE se.page = 'NextSong')
SELECT count(*)::BIGINT AS plays, count(*) FILTER (WHERE m)::BIGINT AS matched,
  count(*) FILTER (WHERE NOT m)::BIGINT AS unmatched, (count(*) FILTER (WHERE m))::DOUBLE / count(*) AS match_rate FROM p
"""

WAREHOUSE_APPEND_RERUN_SQL = f"""
SELECT 'users' AS table_name, userid::VARCHAR AS id, 2 * count(*) AS rows FROM ({USERS_DIMENSION_SQL}) u GROUP BY userid
UNION ALL SELECT 'songs', songid, 2 * count(*) FROM ({SONGS_DIMENSION_SQL}) s GROUP BY songid
UNION ALL SELECT 'artists', artistid, 2 * count(*) FROM ({ARTISTS_DIMENSION_SQL}) a GROUP BY artistid
"""
USER_LEVEL_HISTORY_SQL = f"""
WITH e AS (
  SELECT userid, level, ts, row_number() OVER (PARTITION BY userid ORDER BY ts, sessionid, iteminsession, level) AS n
  FROM ({_STAGING_EVENTS_SELECT}) s WHERE page = 'NextSong' AND userid IS NOT NULL),
i AS (SELECT *, n - row_number() OVER (PARTITION BY userid, level ORDER BY n) AS island FROM e),
p AS (SELECT userid, level, min(n) AS n, min(ts) AS ts, count(*) AS plays FROM i GROUP BY userid, level, island)
SELECT userid, (row_number() OVER w)::INTEGER AS period, level, make_timestamp(ts // 1000 * 1000000) AS valid_from,
  make_timestamp(lead(ts) OVER w // 1000 * 1000000) AS valid_to, plays
FROM p WINDOW w AS (PARTITION BY userid ORDER BY n)
"""
WAREHOUSE_LISTENING_REPORT_SQL = f"""
SELECT artistid, dayofweek(start_time)::VARCHAR AS weekday,
  (SELECT min(name) FROM ({ARTISTS_DIMENSION_SQL}) a WHERE a.artistid = f.artistid) AS name,
  count(*) AS plays, count(DISTINCT userid) AS listeners
FROM ({SONGPLAYS_FACT_SQL}) f WHERE artistid IS NOT NULL GROUP BY artistid, dayofweek(start_time)
"""
WAREHOUSE_BACKFILL_SQL = f"""
WITH e AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS ds, count(*) AS n FROM play_log GROUP BY 1),
f AS (SELECT CAST(start_time AS DATE) AS ds, count(*) AS n FROM ({SONGPLAYS_FACT_SQL}) s GROUP BY 1)
SELECT ds, e.n AS staged_events, coalesce(f.n, 0) AS songplays,
  (sum(coalesce(f.n, 0)) OVER (ORDER BY ds))::BIGINT AS fact_rows FROM e LEFT JOIN f USING (ds)
"""
_LOADED_SQL = {
    "staging_events": STAGING_EVENTS_SQL, "staging_songs": STAGING_SONGS_SQL, "songplays": SONGPLAYS_FACT_SQL,
    "users": USERS_DIMENSION_SQL, "songs": SONGS_DIMENSION_SQL, "artists": ARTISTS_DIMENSION_SQL, "time": TIME_DIMENSION_SQL,
}
WAREHOUSE_DATA_DICTIONARY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column.split()[0]}' AS column_name, {position} AS position,
  '{column.split()[1].upper()}' AS data_type, {column.split()[0] in NOT_NULL.get(table, [])} AS required,
  count(*) - count({column.split()[0]}) AS null_rows, count(DISTINCT {column.split()[0]}) AS distinct_values FROM ({sql})"""
    for table, sql in _LOADED_SQL.items() for position, column in enumerate(TABLE_DDL[table].split(", "), 1)
)
