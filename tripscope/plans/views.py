"""The trip views and dimension tables as reports of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from tripscope.operators import footprint as FP
from tripscope.operators import labels as L
from tripscope.operators import participants as P
from tripscope.operators import quantiles as Q
from tripscope.operators import views as V
from tripscope.operators.periods import report_months as _report_months
from tripscope.plans.context import Inputs
from tripscope.sources.tables import Tables


def registered_participants(spark: SparkSession, data_dir: str, include_testers: bool = False) -> DataFrame:
    """Registered participants with program and tester flag."""
    return P.registered_participants(Tables(spark, data_dir).participants, include_testers)


def label_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label menu with base modes, display text and added 'other' rows."""
    return L.label_dimension(Tables(spark, data_dir).label_options)


def participant_trips(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Trips of registered non-tester participants, each once, with program."""
    return (inputs or Inputs(spark, data_dir)).participant_rows.select(*P.PARTICIPANT_TRIP_COLUMNS)


def labeled_trips(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """The labeled view: user-labelled trips, cleaned and bucketed."""
    return (inputs or Inputs(spark, data_dir)).labeled.select(*V.LABELED_COLUMNS)


def inferred_trips(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """The inferred view: user labels, else a confident prediction."""
    return (inputs or Inputs(spark, data_dir)).inferred.select(*V.INFERRED_COLUMNS)


def sensed_trips(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """The sensed view: each participant trip with its primary sensed mode."""
    return (inputs or Inputs(spark, data_dir)).sensed.select(*V.SENSED_COLUMNS)


def beacon_trips(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Trips with a beacon summary, moded by their longest beacon mode."""
    return (inputs or Inputs(spark, data_dir)).beacon.select(*V.BEACON_COLUMNS)


def trip_footprints(spark: SparkSession, data_dir: str, inputs: Inputs | None = None) -> DataFrame:
    """Energy and CO2 of each labeled trip for its actual and replaced mode."""
    return (inputs or Inputs(spark, data_dir)).footprints.select(*FP.FOOTPRINT_COLUMNS)


def report_months(spark: SparkSession, data_dir: str, start: tuple[int, int] | None = None,
                  end: tuple[int, int] | None = None) -> DataFrame:
    """Every month from start to end inclusive plus 'all', with trip counts."""
    return _report_months(Tables(spark, data_dir).trips, start, end)


def trip_distance_quantile(spark: SparkSession, data_dir: str, q: float = 0.8,
                           inputs: Inputs | None = None) -> DataFrame:
    """Exact q quantile of sensed trip distance per period (metres, miles)."""
    return Q.period_quantile((inputs or Inputs(spark, data_dir)).sensed, q).select(
        "period", "trips", "quantile_m", "quantile_miles")


def approx_distance_quantile(spark: SparkSession, data_dir: str, q: float = 0.8,
                             inputs: Inputs | None = None) -> DataFrame:
    """Approximate q quantile of sensed trip distance per period."""
    return Q.approx_quantile((inputs or Inputs(spark, data_dir)).sensed, q)


def _studied_footprints(inp: Inputs, mode: str) -> DataFrame:
    return inp.studied(inp.footprints, mode)


def sketch_energy_impact_mode(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                              inputs: Inputs | None = None) -> DataFrame:
    """Energy saved by studied-mode trips by replaced mode, with the net total."""
    return FP.impact_by_replaced_mode(_studied_footprints((inputs or Inputs(spark, data_dir)), studied_mode), "energy_impact")


def sketch_co2impact_mode(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                          inputs: Inputs | None = None) -> DataFrame:
    """CO2 saved (pounds) by studied-mode trips by replaced mode, with the net total."""
    return FP.impact_by_replaced_mode(_studied_footprints((inputs or Inputs(spark, data_dir)), studied_mode), "co2_impact_lb")


def impact_by_program(spark: SparkSession, data_dir: str, studied_mode: str = "e-bike",
                      inputs: Inputs | None = None) -> DataFrame:
    """Net energy and CO2 impact of studied-mode trips per program and period."""
    fp = _studied_footprints((inputs or Inputs(spark, data_dir)), studied_mode)
    return FP.impact_totals(fp, ["program"]).select(
        "program", "period", "trips", "energy_total", "co2_total_lb", "unmatched")


