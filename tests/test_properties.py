"""Properties that hold for any input: monthly counts add up to all time,
folding keeps totals, and results do not depend on partitioning."""

from pyspark.sql import functions as F

from tripscope.plans import shares, timeseries


def test_monthly_counts_sum_to_all_time(spark, sf001):
    df = shares.ntrips_total(spark, sf001).filter(~F.col("folded"))
    sums = (df.withColumn("is_all", F.col("period") == "all").groupBy("view", "is_all")
            .agg(F.sum("value").alias("n")).collect())
    got = {(r.view, r.is_all): r.n for r in sums}
    for view in ("labeled", "inferred", "sensed"):
        assert got[(view, True)] == got[(view, False)]


def test_folding_keeps_totals(spark, sf001):
    df = shares.total_trip_length(spark, sf001)
    t = (df.groupBy("period", "view", "folded").agg(F.sum("value").alias("v"))
         .groupBy("period", "view").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect())
    assert all(abs(r.hi - r.lo) <= 1e-6 * max(1.0, abs(r.hi)) for r in t)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in timeseries.ts_all_modes(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in timeseries.ts_all_modes(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        assert abs(x[3] - y[3]) < 1e-9 and abs(x[4] - y[4]) < 1e-9


def test_sample_is_repeatable_across_partitioning(spark, sf001):
    from tripscope.operators import participation as PA
    from tripscope.plans.context import Inputs
    rows = Inputs(spark, sf001).participant_rows
    a = {r.trip_id for r in PA.sample_trips(rows, 25, 7).collect()}
    b = {r.trip_id for r in PA.sample_trips(rows.repartition(13).orderBy(F.rand(3)), 25, 7).collect()}
    c = {r.trip_id for r in PA.sample_trips(rows, 25, 8).collect()}
    assert a == b and len(a) == 25 and a != c
