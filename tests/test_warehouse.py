import os

import pytest

from lakeworks.operators.quality import Check, DataQualityError, run_checks
from lakeworks.plans import warehouse as wh
from tests.oracle import assert_same

CASES = [
    (wh.staging_events, wh.STAGING_EVENTS_SQL),
    (wh.staging_songs, wh.STAGING_SONGS_SQL),
    (wh.stage_events_for_date, wh.STAGE_EVENTS_FOR_DATE_SQL),
    (wh.songplays_fact, wh.SONGPLAYS_FACT_SQL),
    (wh.users_dimension, wh.USERS_DIMENSION_SQL),
    (wh.songs_dimension, wh.SONGS_DIMENSION_SQL),
    (wh.artists_dimension, wh.ARTISTS_DIMENSION_SQL),
    (wh.time_dimension, wh.TIME_DIMENSION_SQL),
    (wh.warehouse_quality_checks, wh.WAREHOUSE_QUALITY_CHECKS_SQL),
    (wh.warehouse_load, wh.WAREHOUSE_LOAD_SQL),
    (wh.warehouse_constraint_report, wh.WAREHOUSE_CONSTRAINT_REPORT_SQL),
    (wh.songplays_match_rate, wh.SONGPLAYS_MATCH_RATE_SQL),
    (wh.warehouse_append_rerun, wh.WAREHOUSE_APPEND_RERUN_SQL),
    (wh.warehouse_data_dictionary, wh.WAREHOUSE_DATA_DICTIONARY_SQL),
    (wh.user_level_history, wh.USER_LEVEL_HISTORY_SQL),
    (wh.warehouse_listening_report, wh.WAREHOUSE_LISTENING_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), root, sql)


def test_unknown_mode_fails(spark, odd):
    with pytest.raises(ValueError):
        wh.users_dimension(spark, odd, mode="upsert")


def test_append_mode_adds_rows(spark, odd):
    first = wh.songs_dimension(spark, odd, mode="truncate").count()
    assert wh.songs_dimension(spark, odd, mode="append").count() == 2 * first
    assert wh.songs_dimension(spark, odd, mode="delete-load").count() == first


def test_checks_report_then_fail(spark):
    ok = spark.createDataFrame([(0,)], "n long")
    bad = spark.createDataFrame([(3,)], "n long")
    empty = spark.createDataFrame([], "n long")
    with pytest.raises(DataQualityError) as err:
        run_checks(spark, [Check("ok", ok), Check("bad", bad), Check("empty", empty)])
    assert [r[3] for r in err.value.report] == [True, False, False]
    assert err.value.report[2][1] is None
    with pytest.raises(DataQualityError):
        run_checks(spark, [])
    with pytest.raises(DataQualityError) as err:
        run_checks(spark, [Check("bad", bad), Check("ok", ok)], fail_fast=True)
    assert [r[0] for r in err.value.report] == ["bad"]
    assert run_checks(spark, [Check("ok", ok)], fail_fast=True).collect()[0].passed


def test_partition_rerun_keeps_other_dates(spark, sf001):
    import datetime as dt

    a = wh.stage_events_for_date(spark, sf001, dt.date(2021, 1, 1)).count()
    b = wh.stage_events_for_date(spark, sf001, dt.date(2021, 1, 2)).count()
    again = wh.stage_events_for_date(spark, sf001, dt.date(2021, 1, 1)).count()
    assert a == again and a > 0 and b > 0
    table = spark.table("warehouse.staging_events_by_date")
    counts = {r.ds: r["count"] for r in table.groupBy("ds").count().collect()}
    assert counts[dt.date(2021, 1, 1)] == a and counts[dt.date(2021, 1, 2)] == b


def test_constraint_report_counts(spark, odd):
    report = {(r.table_name, r.column_name, r.rule): r.violations
              for r in wh.warehouse_constraint_report(spark, odd).collect()}
    facts = wh.songplays(*wh._staged(spark, odd))
    rows = facts.count()
    distinct = facts.where("playid IS NOT NULL").select("playid").distinct().count()
    assert report[("songplays", "playid", "primary_key")] == rows - distinct
    assert report[("songplays", "playid", "max_length")] == 0
    assert ("time", "weekday", "max_length") in report
    assert len(report) == 4 + 7 + sum(len(v) for v in wh.TEXT_LIMITS.values())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_against_plain_search(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    events, songs = (df.collect() for df in wh._staged(spark, root))
    by_artist = {}
    for s in songs:
        by_artist.setdefault(s.artist_name, set()).add((s.title, s.duration, s.song_id))
    missed = {}
    for e in events:
        known = e.artist is not None and by_artist.get(e.artist, ())
        if e.page == "NextSong" and not (e.length is not None and any((t, d) == (e.song, e.length) and t is not None for t, d, _ in known or ())):
            missed[e.artist, e.song, e.length] = missed.get((e.artist, e.song, e.length), 0) + 1
    found = {(r.artist, r.song, r.length): r for r in wh.unmatched_play_suggestions(spark, root).collect()}
    assert {k: r.plays for k, r in found.items()} == missed
    for (artist, song, length), r in list(found.items())[:1500]:
        own = by_artist.get(artist, ()) if artist is not None else ()
        reason = "unknown_artist" if not own else "length_differs" if song is not None and any(t == song for t, _, _ in own) else "unknown_title"
        best = min(((edit_distance(song, t), abs(d - length) if length is not None else 0, i) for t, d, i in own if t is not None and d is not None),
                   default=(None, None, None)) if song is not None else (None, None, None)
        assert (r.reason, r.distance, r.suggested_song_id) == (reason, best[0], best[2])


def test_songs_match_without_accents_and_punctuation(spark):
    events = spark.createDataFrame(
        [("NextSong", "Beyonc\u00e9", "D\u00e9j\u00e0 Vu"), ("NextSong", "BEYONCE", "deja  vu!"), ("NextSong", "BEYONCE", "deja  vu!"),
         ("NextSong", "Abba", "SOS"), ("NextSong", None, None), ("NextSong", "?", "!"), ("Home", "beyonce", "deja vu")], "page string, artist string, song string")
    songs = spark.createDataFrame([("s2", "Beyonc\u00e9", "D\u00e9j\u00e0 Vu"), ("s1", "Beyonce\u0301", "Deja-vu"), ("s3", "Abba", "S.O.S."), ("s4", "-", "..")],
                                  "song_id string, artist_name string, title string")
    assert [tuple(r) for r in wh.folded_matches(events, songs).collect()] == [("BEYONCE", "deja  vu!", 2, "s1")]


def test_closest_song_of_an_artist_with_many_songs(spark):
    titles = [f"{k * 7919 % 1009:04d} {'la ' * (k % 5)}" for k in range(3 * wh.TITLES_AT_ONCE)]
    songs = spark.createDataFrame([("Wild", t, k % 9, f"s{k:04d}") for k, t in enumerate(titles)] * 2,
                                  "artist_name string, title string, duration int, song_id string")
    played = [titles[5], "0123 la", "lala 99", None]
    missed = spark.createDataFrame([("Wild", s, 4, 1) for s in played] + [("Nobody", "0123", 4, 2)], "artist string, song string, length int, plays long")
    found = {(r.artist, r.song): r for r in wh.closest_titles(missed, songs).collect()}
    assert len(found) == 5 and found["Nobody", "0123"].best is None and not found["Nobody", "0123"].known
    assert found["Wild", None].known and found["Wild", None].best is None
    for song in played[:3]:
        r = found["Wild", song]
        best = min((edit_distance(song, t), abs(k % 9 - 4), f"s{k:04d}") for k, t in enumerate(titles))
        assert (r.best.distance, r.best.apart, r.best.song_id) == best and r.titled == (song in titles)
