"""Stretches of time in which one traveller has several trips at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400.0


def overlapping_stretches(trips: DataFrame) -> DataFrame:
    """Trips of a user that overlap, directly or through others, form one stretch; one row
    per stretch of at least two trips.

    ``trips`` has user_id, start_ts, end_ts and miles, each trip once.  A trip that starts when
    another ends doesn't overlap it, and a trip must end after its start to count.

    The trips of a user are sorted day by day (from midnight UTC), so no task sorts all trips of a busy
    traveller.  What a day must know of earlier ones is only how far their trips reach and
    which stretch began last.
    """
    day = ["user_id", "_day"]
    t = trips.filter(F.col("end_ts") > F.col("start_ts")).withColumn("_day", F.floor(F.col("start_ts") / DAY))
    so_far = Window.partitionBy(*day).orderBy("start_ts")
    earlier_days = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)

    reach = t.groupBy(*day).agg(F.max("end_ts").alias("_end")) \
        .select(*day, F.max("_end").over(earlier_days).alias("_before"))
    reached = F.greatest("_before", F.max("end_ts").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
    begins = t.join(reach, day).withColumn("_reached", reached) \
        .withColumn("_begin", F.when(F.col("_reached").isNull() | (F.col("start_ts") >= F.col("_reached")), F.col("start_ts")))
    # null: the stretch began on an earlier day
    parts = begins.withColumn("first_start_ts", F.max("_begin").over(so_far.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*day, "first_start_ts").agg(
            F.max("end_ts").alias("last_end_ts"), F.count("*").alias("trips"),
            F.sum(F.col("end_ts") - F.col("start_ts")).alias("travel_s"), F.sum("miles").alias("miles"))
    # a lone trip matters only if a later day may continue it
    last = F.max("first_start_ts").over(Window.partitionBy(*day))
    parts = parts.withColumn("_last", last).filter(
        (F.col("trips") > 1) | F.col("first_start_ts").isNull() | (F.col("first_start_ts") == F.col("_last"))).checkpoint()

    begun = parts.groupBy(*day).agg(F.max("first_start_ts").alias("_last")) \
        .select(*day, F.last("_last", ignorenulls=True).over(earlier_days).alias("_continued"))
    return parts.drop("_last").join(begun, day) \
        .withColumn("first_start_ts", F.coalesce("first_start_ts", "_continued")) \
        .groupBy("user_id", "first_start_ts").agg(
            F.max("last_end_ts").alias("last_end_ts"), F.sum("trips").alias("trips"),
            F.sum("travel_s").alias("travel_s"), F.sum("miles").alias("miles")) \
        .filter(F.col("trips") > 1)
