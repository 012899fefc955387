"""Tables for the public dashboard: share charts ready to show, reports in metric units,
and reports for a chosen year or month."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.config import FOLD_PERCENT, Deployment
from tripscope.operators.labels import attach_label_info, label_dimension
from tripscope.operators.periods import ALL
from tripscope.plans import participation, shares, timeseries, views
from tripscope.plans.context import Inputs
from tripscope.plans.jobs import published_root
from tripscope.plans.modes import subset_coverage
from tripscope.sources.store import publish

CHARTS = {
    "ntrips_total": shares.ntrips_total,
    "ntrips_commute_mode_confirm": shares.ntrips_commute_mode_confirm,
    "ntrips_purpose": shares.ntrips_purpose,
    "ntrips_under80": shares.ntrips_under80,
    "total_trip_length": shares.total_trip_length,
    "total_trip_length_land": shares.total_trip_length_land,
}


def _charts(spark: SparkSession, data_dir: str, inp: Inputs) -> DataFrame:
    """The rows of all share charts, with the chart's name."""
    parts = [fn(spark, data_dir, inputs=inp).select(
        F.lit(name).alias("chart"), "period", "view", "folded", "label", F.col("value").cast("double").alias("value"),
        "percent") for name, fn in CHARTS.items()]
    return reduce(DataFrame.unionByName, parts)


def ordered_segments(charts: DataFrame, label_options: DataFrame) -> DataFrame:
    """The folded rows of ``charts`` in the order in which they are drawn, with the text
    to show.  The largest category before folding comes first.  An 'other' that was
    small or absent before folding comes last, since it is a sum of leftovers."""
    same = Window.partitionBy("chart", "period", "view", "label")
    before = lambda c: F.max(F.when(~F.col("folded"), F.col(c))).over(same)
    rows = charts.withColumn("before", before("value")).withColumn("share", before("percent")).filter("folded")
    leftover = F.lower("label").eqNullSafe("other") & F.coalesce(F.col("share") <= FOLD_PERCENT, F.lit(True))
    place = Window.partitionBy("chart", "period", "view").orderBy(leftover, F.col("before").desc_nulls_last(), "label")
    rows = rows.withColumn("position", F.row_number().over(place))
    dimension = label_dimension(label_options)
    rows = attach_label_info(attach_label_info(rows, dimension, "label", "MODE").withColumnRenamed(
        "label_display", "mode_text").drop("label_base_mode"), dimension, "label", "PURPOSE")
    text = F.when(F.col("view") == "sensed", F.col("label")) \
        .when(F.col("chart") == "ntrips_purpose", F.col("label_display")).otherwise(F.col("mode_text"))
    return rows.select("chart", "period", "view", "label", text.alias("text"), "position", "value", "percent")


def publish_dashboard_tables(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Publish the chart segments with the coverage and diagnostics tables beside them.

    Each table is a new version in its own folder.  The table ``dashboard`` names the
    versions that belong together and is written last, so readers who start there see
    one run's tables and never a mix.
    """
    inp = inputs or Inputs(spark, data_dir, materialize=True)
    root = f"{published_root(spark, data_dir)}/dashboard-tables"
    tables = {
        "segments": ordered_segments(_charts(spark, data_dir, inp), inp.label_options),
        "subset_coverage": subset_coverage(spark, data_dir, inputs=inp),
        "view_coverage": participation.view_coverage(spark, data_dir, inputs=inp),
        "view_diagnostics": participation.view_diagnostics(spark, data_dir, inputs=inp),
    }
    written = {name: publish(df, f"{root}/{name}", []) for name, df in tables.items()}
    publish(spark.createDataFrame(list(written.items()), "name string, path string"), f"{root}/dashboard", [])
    return spark.read.parquet(written["segments"])


def report_on_request(spark: SparkSession, data_dir: str, year: int | None = None,
                      month: int | None = None) -> DataFrame:
    """The share reports over the trips of one year or month (or all), as one period.

    Mean lengths, trips per day and weekday, and coverage of the same time are
    published beside the result.
    """
    inp = Inputs(spark, data_dir, materialize=True, year=year, month=month)
    chosen = F.col("period") == ALL  # all the trips that are left
    name = "-".join(str(part) for part in (year, month) if part is not None) or ALL
    root = f"{published_root(spark, data_dir)}/on-request/{name}"
    beside = {
        "average_miles_mode_confirm": shares.average_miles_mode_confirm,
        "ntrips_per_day": shares.ntrips_per_day,
        "ntrips_per_weekday": shares.ntrips_per_weekday,
        "view_coverage": participation.view_coverage,
    }
    for report, fn in beside.items():
        publish(fn(spark, data_dir, inputs=inp).filter(chosen).drop("period"), f"{root}/{report}", [])
    rows = _charts(spark, data_dir, inp).filter(chosen).select(
        F.col("chart").alias("report"), "view", "folded", "label", "value", "percent")
    return spark.read.parquet(publish(rows, f"{root}/shares", []))


def yearly_report(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """The share reports of one calendar year."""
    return report_on_request(spark, data_dir, year)


def _rows(df: DataFrame, report: str, label: str, value: Column, unit: str = "km") -> DataFrame:
    view = F.col("view") if "view" in df.columns else F.lit("sensed" if "sensed" in report else "labeled")
    return df.select(F.lit(report).alias("report"), "period", view.alias("view"),
                     F.col(label).cast("string").alias("label"), value.cast("double").alias("value"),
                     F.lit(unit).alias("unit"))


def refresh_metric_unit_reports(spark: SparkSession, data_dir: str, deployment: Deployment | None = None) -> DataFrame:
    """Recompute and publish the distance and CO2 reports in kilometres and kilograms."""
    inp = Inputs(spark, data_dir, replace(deployment or Deployment(), metric_units=True), materialize=True)
    mode = {"studied_mode": inp.deployment.studied_mode}
    run = lambda fn, **options: fn(spark, data_dir, inputs=inp, **options)
    value, mean = F.col("value"), F.col("mean_miles")
    parts = [
        _rows(run(shares.total_trip_length).filter("not folded"), "total_trip_length", "label", value),
        _rows(run(shares.total_trip_length_land).filter("not folded"), "total_trip_length_land", "label", value),
        _rows(run(shares.total_trip_length_mode_replaced_mode, **mode).filter("not folded"),
              "total_trip_length_mode_replaced_mode", "label", value),
        _rows(run(shares.average_miles_mode_confirm), "average_miles_mode_confirm", "label", mean),
        _rows(run(shares.average_miles_sensed_mode), "average_miles_sensed_mode", "label", mean),
        _rows(run(shares.average_miles_replaced_mode, **mode), "average_miles_replaced_mode", "label", mean),
        _rows(run(timeseries.ts_mode_miles, **mode), "ts_mode_miles", "date", F.col("miles")),
        _rows(run(timeseries.ts_mode_miles_user, **mode), "ts_mode_miles_user", "date", value),
        _rows(run(timeseries.ts_emissions_user), "ts_emissions_user", "date", value, "kg"),
        _rows(run(views.sketch_co2impact_mode, **mode), "sketch_co2impact_mode", "label", F.col("total"), "kg"),
    ]
    # a version holds all reports, so a reader never sees those of two runs together
    path = publish(reduce(DataFrame.unionByName, parts), f"{published_root(spark, data_dir)}/metric-units",
                   ["report", "period"])
    return spark.read.schema("view string, label string, value double, unit string, report string, period string") \
        .parquet(path).select("report", "period", "view", "label", "value", "unit")
