import pytest
from pyspark.sql import functions as F

from lakeworks.operators.sessions import event_phase, events_between_markers
from lakeworks.plans import clickstream as cs
from tests.oracle import assert_same

CASES = [
    (cs.plays_between_home_visits, cs.PLAYS_BETWEEN_HOME_VISITS_SQL),
    (cs.hourly_plays, cs.HOURLY_PLAYS_SQL),
    (cs.downgrade_phase, cs.DOWNGRADE_PHASE_SQL),
    (cs.pages_not_visited_by_blank_user, cs.PAGES_NOT_VISITED_BY_BLANK_USER_SQL),
    (cs.distinct_users_by_gender, cs.DISTINCT_USERS_BY_GENDER_SQL),
    (cs.top_artist, cs.TOP_ARTIST_SQL),
    (cs.normalized_song_titles, cs.NORMALIZED_SONG_TITLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, root), root, sql)


def test_bucketing_does_not_change_answer(spark):
    rows = [
        ("u", 1, "play"), ("u", 5, "home"), ("u", 5, "play"), ("u", 7, "home"), ("u", 8, "home"),
        ("u", 9, "play"), ("u", 30, "play"), ("u", 31, "home"), ("", 2, "play"), ("", 2, "play"),
        ("v", 4, "play"),
    ]
    df = spark.createDataFrame(rows, "user string, ts long, kind string")
    answers = set()
    for bucket in (1, 3, 10, 1000):
        out = events_between_markers(
            df, "user", "ts", F.col("kind") == "play", F.col("kind") == "home", bucket_ms=bucket
        ).collect()[0]
        answers.add((out.segments, round(out.avg_events, 9)))
        phases = event_phase(df, "user", "ts", F.col("kind") == "home", bucket_ms=bucket)
        got = sorted((r.user, r.ts, r.kind, r.phase) for r in phases.collect())
        brute = sorted(
            (u, t, k, sum(1 for u2, t2, k2 in rows if u2 == u and k2 == "home" and t2 >= t))
            for u, t, k in rows
        )
        assert got == brute
    # segments: u closed by 5 (plays 1,5), by 31 (9,30); '' none; v none -> 4 segments, 7 plays
    assert answers == {(4, 1.75)}


def test_quantiles_within_rank_error(spark, sf001):
    out = cs.approx_play_length_quantiles(spark, sf001).collect()[0]
    values = sorted(
        r.length
        for r in spark.read.parquet(f"{sf001}/play_log.parquet")
        .where("page = 'NextSong' AND length IS NOT NULL AND NOT isnan(length)")
        .select("length")
        .collect()
    )
    n = len(values)
    assert out.n == n
    import bisect

    for p, q in ((0.25, out.q1), (0.5, out.median), (0.75, out.q3)):
        lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_bucket_width_narrows_for_busy_users(spark):
    from lakeworks.operators.sessions import HOUR_MS, bucket_width

    # one made-up user with 50 events in one hour, another with 2
    rows = [("hot", i * 1000) for i in range(50)] + [("cold", 0), ("cold", 5)]
    df = spark.createDataFrame(rows, "user string, ts long")
    assert bucket_width(df, "user", "ts", max_rows=100) == HOUR_MS
    assert bucket_width(df, "user", "ts", max_rows=10) == HOUR_MS * 10 // 50
