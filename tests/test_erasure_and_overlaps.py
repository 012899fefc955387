"""People erased from all tables, and trips that overlap in time, on rows that the tests build."""

import random

import pytest

from tests import builders as B
from tripscope.operators.overlaps import overlapping_stretches
from tripscope.plans import erasure
from tripscope.sources.store import list_dirs
from tripscope.sources.tables import SCHEMAS


def _plain_stretches(trips):
    """Links every pair of overlapping trips of a user and follows the links."""
    group = list(range(len(trips)))
    for i, (u, s, e, _) in enumerate(trips):
        for j, (v, s2, e2, _) in enumerate(trips[:i]):
            if u == v and s < e2 and s2 < e and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    found = [[t for t, h in zip(trips, group) if h == g] for g in set(group)]
    return sorted((ts[0][0], min(t[1] for t in ts), max(t[2] for t in ts), len(ts), sum(t[2] - t[1] for t in ts),
                   float(sum(t[3] for t in ts))) for ts in found if len(ts) > 1)


def test_stretches_equal_a_comparison_of_all_pairs(spark):
    draw, trips = random.Random(4), []
    for user in range(40):
        for _ in range(draw.randrange(1, 25)):
            start = float(draw.randrange(0, 8 * 86400, 3600))
            # some trips last for days, some end when the next one starts
            trips.append((f"u{user}", start, start + draw.choice([3600.0, 7200.0, 3600.0, 2.5 * 86400]), draw.randrange(9)))
    rows = spark.createDataFrame([(*t[:3], float(t[3])) for t in trips], "user_id string, start_ts double, end_ts double, miles double")
    found = overlapping_stretches(rows).select("user_id", "first_start_ts", "last_end_ts", "trips", "travel_s", "miles")
    assert sorted(map(tuple, found.collect())) == _plain_stretches(trips)


def test_trips_that_only_touch_or_last_no_time_do_not_overlap(spark):
    rows = spark.createDataFrame([("a", 0.0, 10.0, 1.0), ("a", 10.0, 20.0, 1.0), ("a", 15.0, 15.0, 1.0), ("b", 5.0, 8.0, 1.0),
                                  ("c", 86000.0, 90000.0, 1.0), ("c", 86400.0, 86500.0, 2.0)],
                                 "user_id string, start_ts double, end_ts double, miles double")
    assert [(r.user_id, r.first_start_ts, r.last_end_ts, r.trips) for r in overlapping_stretches(rows).collect()] == [
        ("c", 86000.0, 90000.0, 2)]


TESTER, LEAVER, OTHER = ("0a0a0a0a-0000-4000-8000-00000000000" + d for d in "123")


@pytest.fixture
def people(spark, tmp_path):
    """Seven small tables about a tester, a person who leaves and one who stays."""
    tables = {
        "participants": [(TESTER, "prog_test_1"), (LEAVER, "prog_a"), (OTHER, "progtest_b")],
        "profiles": [(OTHER, "ios", "17", "1")],
        "manual_inputs": [(f"i{k}", u, "manual/mode_confirm", 1.0, 1.0, 2.0, "", "walk") for k, u in enumerate([TESTER, LEAVER, OTHER])],
        "processing_state": [(TESTER, "stage", 1.0, 1.0)],
        "device_entries": [("e1", TESTER, None, "{}"), ("e1", TESTER, None, "{}"), ("e2", OTHER, None, "{}")],
        "entry_survey": [(k, None, ref, *[None] * 8) for k, ref in enumerate(
            ["{" + TESTER.upper() + "}", TESTER.replace("-", ""), LEAVER, "nobody", None])],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    B.trips(spark, [{"user_id": u} for u in (TESTER, TESTER, LEAVER, OTHER)]).write.parquet(f"{tmp_path}/trips.parquet")
    return str(tmp_path)


def _counts(df):
    return {(r.user_id, r.source_table): r.removed for r in df.collect()}


def _sizes(tables):
    return {name: getattr(tables, name).count() for name in erasure.PERSONAL_TABLES}


def test_people_are_erased_from_every_table(spark, people):
    removed = _counts(erasure.erase_participants(spark, people))
    assert removed == {(TESTER, t): n for t, n in dict(participants=1, profiles=0, trips=2, manual_inputs=1, processing_state=1,
                                                       device_entries=2, entry_survey=2).items()}
    left = _sizes(erasure.remaining_tables(spark, people))
    assert left == dict(participants=2, profiles=1, trips=2, manual_inputs=2, processing_state=0, device_entries=1, entry_survey=3)

    root = erasure._sets_root(spark, people)
    assert _counts(erasure.erase_participants(spark, people)) == removed and len(list_dirs(spark, root)) == 1  # nothing new

    later = _counts(erasure.erase_participants(spark, people, [LEAVER, "unknown"]))
    assert sum(later.values()) == 4 and len(later) == 14
    tables = erasure.remaining_tables(spark, people)
    assert [r.user_id for r in tables.participants.collect()] == [OTHER]
    assert {r.user_ref for r in tables.entry_survey.collect()} == {"nobody", None}


def test_nobody_to_erase_writes_nothing(spark, people):
    assert erasure.erase_participants(spark, people, []).count() == 0
    assert list_dirs(spark, erasure._sets_root(spark, people)) == []


def test_a_stopped_erasure_shows_nothing_and_is_completed(spark, people, monkeypatch):
    before, write, written = _sizes(erasure.remaining_tables(spark, people)), erasure.VersionedTable.write, []

    def stop_after_three(self, df, *more):
        if len(written) == 3:
            raise RuntimeError("stopped")
        written.append(self.root)
        return write(self, df, *more)

    monkeypatch.setattr(erasure.VersionedTable, "write", stop_after_three)
    with pytest.raises(RuntimeError):
        erasure.erase_participants(spark, people)
    assert _sizes(erasure.remaining_tables(spark, people)) == before
    monkeypatch.setattr(erasure.VersionedTable, "write", write)
    assert sum(_counts(erasure.erase_participants(spark, people)).values()) == 9
    assert all(len(list_dirs(spark, root)) == 1 for root in written)  # finished tables are not written again
    assert _sizes(erasure.remaining_tables(spark, people))["trips"] == 2
