"""Registered participants and the trips that belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.scalars import is_tester, program_of


def registered_participants(participants: DataFrame, include_testers: bool = False) -> DataFrame:
    """One row per registered user with its program and tester flag.

    Testers (token containing the literal ``_test_``) are left out unless
    ``include_testers`` is set.
    """
    df = participants.select(
        "user_id", "token",
        program_of("token").alias("program"),
        is_tester("token").alias("is_tester"),
    )
    if not include_testers:
        df = df.filter(~F.col("is_tester"))
    return df.dropDuplicates(["user_id"])


def participant_trip_rows(trips: DataFrame, participants: DataFrame,
                          include_testers: bool = False, dedup: bool = True) -> DataFrame:
    """All trip columns plus ``program`` for trips of registered participants.

    Each trip_id appears once (repeated export rows are exact copies) unless
    ``dedup`` is off, for callers that de-duplicate a narrower projection.
    The participant table is joined on user_id; adaptive execution broadcasts
    it when it is small and otherwise splits the hot traveller's partition.
    """
    users = registered_participants(participants, include_testers).select("user_id", "program")
    rows = trips.join(users, "user_id", "inner")
    return rows.dropDuplicates(["trip_id"]) if dedup else rows


PARTICIPANT_TRIP_COLUMNS = ["trip_id", "user_id", "program", "write_ts", "start_ts",
                            "year", "month", "day", "weekday", "distance", "duration"]


def participant_trips(trips: DataFrame, participants: DataFrame) -> DataFrame:
    """Trips of registered non-tester participants, each once, with the program."""
    return participant_trip_rows(trips, participants).select(*PARTICIPANT_TRIP_COLUMNS)
