import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourglass.operators import intervals as iv
from hourglass.operators import timeline as tl
from hourglass.operators import wearable as wb
from tests.helpers import at

SPAN = "k bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, id bigint"


def test_trim_overlaps_example(spark):
    rows = [(1, at(seconds=a), at(seconds=b), i) for i, (a, b) in enumerate([(0, 10), (2, 5), (8, 15), (15, 20)])]
    out = iv.trim_overlaps(spark.createDataFrame(rows, SPAN), ["k"]).orderBy("start_ts").collect()
    assert [(r.start_ts, r.end_ts) for r in out] == [(at(seconds=0), at(seconds=10)), (at(seconds=10), at(seconds=15)),
                                                     (at(seconds=15), at(seconds=20))]


def test_trim_overlaps_carries_across_midnight(spark):
    rows = [(1, at(hours=23), at(hours=26), 1), (1, at(hours=24, minutes=30), at(hours=27), 2)]
    out = iv.trim_overlaps(spark.createDataFrame(rows, SPAN), ["k"]).orderBy("start_ts").collect()
    assert [(r.start_ts, r.end_ts) for r in out] == [(at(hours=23), at(hours=26)), (at(hours=26), at(hours=27))]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5000), st.integers(1, 4000)), min_size=1, max_size=25))
def test_trim_gives_disjoint_intervals_covering_the_same_time(spark, spans):
    rows = [(k, at(seconds=s), at(seconds=s + d), i) for i, (k, s, d) in enumerate(spans)]
    out = iv.trim_overlaps(spark.createDataFrame(rows, SPAN), ["k"]).collect()
    for k in {r[0] for r in rows}:
        mine = sorted((r.start_ts, r.end_ts) for r in out if r.k == k)
        assert all(a[1] <= b[0] for a, b in zip(mine, mine[1:]))
        covered = sum((e - s).total_seconds() for s, e in mine)
        union, cur = 0.0, None
        for s, e in sorted((r[1], r[2]) for r in rows if r[0] == k):
            if cur is None or s > cur[1]:
                union += 0 if cur is None else (cur[1] - cur[0]).total_seconds()
                cur = [s, e]
            else:
                cur[1] = max(cur[1], e)
        union += (cur[1] - cur[0]).total_seconds()
        assert covered == union


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 20000), st.integers(1, 9000)), min_size=1, max_size=15),
    st.lists(st.tuples(st.integers(0, 1), st.integers(0, 20000), st.integers(1, 9000)), min_size=1, max_size=15),
)
def test_binned_interval_join_equals_naive_join(spark, left, right):
    l = spark.createDataFrame([(k, at(seconds=s), at(seconds=s + d), i) for i, (k, s, d) in enumerate(left)], SPAN)
    r = spark.createDataFrame([(k, at(seconds=s), at(seconds=s + d), i) for i, (k, s, d) in enumerate(right)], SPAN)
    binned = iv.interval_intersect(l, r.withColumnRenamed("id", "rid"), ["k"], "id", ["rid"])
    got = sorted((x.id, x.rid, x.start_ts, x.end_ts) for x in binned.collect())
    want = sorted(
        (i, j, max(ls, rs), min(le, re))
        for i, (lk, ls, le) in enumerate((k, at(seconds=s), at(seconds=s + d)) for k, s, d in left)
        for j, (rk, rs, re) in enumerate((k, at(seconds=s), at(seconds=s + d)) for k, s, d in right)
        if lk == rk and ls < re and le > rs
    )
    assert got == want


def test_session_gap_boundary(spark):
    rows = [(1, at(), at(seconds=10)), (1, at(seconds=3010), at(seconds=3020)), (1, at(seconds=6021), at(seconds=6030))]
    out = iv.sessionize(spark.createDataFrame(rows, "k bigint, start_ts timestamp_ntz, end_ts timestamp_ntz"), ["k"])
    assert [r.session_id for r in out.orderBy("start_ts").collect()] == [1, 1, 2]


def test_heart_rate_gap_thresholds(spark):
    minutes = [0, 14, 29, 328, 628]
    samples = spark.createDataFrame([(1, at(minutes=m)) for m in minutes], "subject_id bigint, ts timestamp_ntz")
    gaps = wb.heart_rate_gaps(samples, at(minutes=628)).orderBy("start_ts").collect()
    assert [(g.cat_main, g.priority) for g in gaps] == [("BATH", 15), ("BATH", 15), ("UNKNOWN", 12)]


EVENTS = "subject_id bigint, event_date date, start_ts timestamp_ntz, end_ts timestamp_ntz, is_afk boolean, cat_main string, cat_sub string, priority int"


def _slot_winner(spark, work_seconds):
    rows = [
        (1, at().date(), at(), at(minutes=15), False, "BATH", "bath", 15),
        (1, at().date(), at(), at(seconds=work_seconds), False, "WORK", "work", 50),
    ]
    out = tl.behavior_timeline(spark.createDataFrame(rows, EVENTS), at(minutes=15)).collect()
    assert len(out) == 1
    return out[0]


def test_slot_winner_demotes_low_priority_only_with_a_minute_of_activity(spark):
    assert _slot_winner(spark, 59).cat_main == "BATH"
    won = _slot_winner(spark, 60)
    assert won.cat_main == "WORK" and won.overlap_sec == 60


def test_empty_slots_are_unobserved(spark):
    rows = [(1, at().date(), at(), at(minutes=10), False, "GAME", "game", 55)]
    out = tl.behavior_timeline(spark.createDataFrame(rows, EVENTS), at(minutes=45)).orderBy("time_slot").collect()
    assert [(r.cat_main, r.overlap_sec) for r in out] == [("GAME", 600), ("UNOBSERVED", 900), ("UNOBSERVED", 900)]


def test_slot_overlap_is_capped(spark):
    rows = [(1, at().date(), at(), at(minutes=15), False, "WORK", "work", 50),
            (1, at().date(), at(), at(minutes=15), False, "WORK", "work", 50)]
    out = tl.behavior_timeline(spark.createDataFrame(rows, EVENTS), at(minutes=15)).collect()
    assert out[0].overlap_sec == 900 and out[0].cat_main == "WORK"


def test_each_slot_once(spark, small):
    from hourglass.plans import activity as act

    df = act.behavior_timeline(spark, small)
    assert df.count() == df.select("subject_id", "time_slot").distinct().count()
    assert df.where(F.col("overlap_sec") > 900).count() == 0


def test_intervals_are_split_once_and_stay_whole_without_overlap(spark):
    schema = "k string, id int, start_ts timestamp_ntz, end_ts timestamp_ntz"
    minute = lambda m: dt.datetime(2026, 4, 1, 9) + dt.timedelta(minutes=m)
    left = [("a", 1, 0, 10), ("a", 2, 20, 30), ("a", 3, 50, 70), ("a", 4, 110, 130), ("a", 5, 170, 200), ("b", 6, 0, 10)]
    right = [("a", 7, 5, 8), ("a", 7, 5, 8), ("a", 8, 8, 20), ("a", 9, 62, 65), ("a", 9, 175, 185)]
    frame = lambda rows: spark.createDataFrame([(k, i, minute(s), minute(e)) for k, i, s, e in rows], schema)
    out = iv.interval_split(frame(left), frame(right).withColumnRenamed("id", "other"), ["k"], "id", ["other"])
    got = sorted(((r.id, r.start_ts, r.end_ts, r.other) for r in out.collect()), key=lambda r: r[:2])
    want = [(1, 5, 8, 7), (1, 8, 10, 8), (2, 20, 30, None), (3, 62, 65, 9), (4, 110, 130, None), (5, 175, 185, 9), (6, 0, 10, None)]
    assert got == [(i, minute(s), minute(e), other) for i, s, e, other in want]
