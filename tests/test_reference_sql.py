"""Reports compared with independent DuckDB statements at scale 0.01."""

import pytest

from tests.compare import compare
from tripscope.plans import expected_sql as R
from tripscope.plans import shares as M
from tripscope.plans import timeseries as TS
from tripscope.plans import views as VW

CASES = [
    ("ntrips_total", M.ntrips_total, R.NTRIPS_TOTAL_SQL),
    ("total_trip_length", M.total_trip_length, R.TOTAL_TRIP_LENGTH_SQL),
    ("total_trip_length_land", M.total_trip_length_land, R.TOTAL_TRIP_LENGTH_LAND_SQL),
    ("ntrips_commute_mode_confirm", M.ntrips_commute_mode_confirm, R.NTRIPS_COMMUTE_MODE_CONFIRM_SQL),
    ("ntrips_purpose", M.ntrips_purpose, R.NTRIPS_PURPOSE_SQL),
    ("ntrips_mode_purpose", M.ntrips_mode_purpose, R.NTRIPS_MODE_PURPOSE_SQL),
    ("ntrips_mode_total", M.ntrips_mode_total, R.NTRIPS_MODE_TOTAL_SQL),
    ("total_trip_length_mode_replaced_mode", M.total_trip_length_mode_replaced_mode,
     R.TOTAL_TRIP_LENGTH_MODE_REPLACED_MODE_SQL),
    ("mode_share_by_program", M.mode_share_by_program, R.MODE_SHARE_BY_PROGRAM_SQL),
    ("average_miles_mode_confirm", M.average_miles_mode_confirm, R.AVERAGE_MILES_MODE_CONFIRM_SQL),
    ("average_miles_sensed_mode", M.average_miles_sensed_mode, R.AVERAGE_MILES_SENSED_MODE_SQL),
    ("average_miles_replaced_mode", M.average_miles_replaced_mode, R.AVERAGE_MILES_REPLACED_MODE_SQL),
    ("ntrips_per_day", M.ntrips_per_day, R.NTRIPS_PER_DAY_SQL),
    ("ntrips_per_weekday", M.ntrips_per_weekday, R.NTRIPS_PER_WEEKDAY_SQL),
    ("ntrips_sensed_per_day", M.ntrips_sensed_per_day, R.NTRIPS_SENSED_PER_DAY_SQL),
    ("ntrips_sensed_per_weekday", M.ntrips_sensed_per_weekday, R.NTRIPS_SENSED_PER_WEEKDAY_SQL),
    ("ntrips_mode_per_day", M.ntrips_mode_per_day, R.NTRIPS_MODE_PER_DAY_SQL),
    ("ntrips_mode_per_weekday", M.ntrips_mode_per_weekday, R.NTRIPS_MODE_PER_WEEKDAY_SQL),
    ("ntrips_under80", M.ntrips_under80, R.NTRIPS_UNDER80_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    problem = compare(fn(spark, sf001), sql, sf001)
    assert problem is None, f"{name}: {problem}"



MORE = [
    ("labeled_trips", VW.labeled_trips, R.LABELED_TRIPS_SQL),
    ("inferred_trips", VW.inferred_trips, R.INFERRED_TRIPS_SQL),
    ("sensed_trips", VW.sensed_trips, R.SENSED_TRIPS_SQL),
    ("beacon_trips", VW.beacon_trips, R.BEACON_TRIPS_SQL),
    ("participant_trips", VW.participant_trips, R.PARTICIPANT_TRIPS_SQL),
    ("registered_participants", VW.registered_participants, R.REGISTERED_PARTICIPANTS_SQL),
    ("label_dimension", VW.label_dimension, R.LABEL_DIMENSION_SQL),
    ("report_months", VW.report_months, R.REPORT_MONTHS_SQL),
    ("trip_footprints", VW.trip_footprints, R.TRIP_FOOTPRINTS_SQL),
    ("sketch_energy_impact_mode", VW.sketch_energy_impact_mode, R.SKETCH_ENERGY_IMPACT_MODE_SQL),
    ("sketch_co2impact_mode", VW.sketch_co2impact_mode, R.SKETCH_CO2IMPACT_MODE_SQL),
    ("impact_by_program", VW.impact_by_program, R.IMPACT_BY_PROGRAM_SQL),
    ("trip_distance_quantile", VW.trip_distance_quantile, R.TRIP_DISTANCE_QUANTILE_SQL),
    ("ts_users", TS.ts_users, R.TS_USERS_SQL),
    ("ts_emissions_user", TS.ts_emissions_user, R.TS_EMISSIONS_USER_SQL),
    ("ts_energy_user", TS.ts_energy_user, R.TS_ENERGY_USER_SQL),
    ("series_extremes", TS.series_extremes, R.SERIES_EXTREMES_SQL),
    ("ts_emissions_vmt", TS.ts_emissions_vmt, R.TS_EMISSIONS_VMT_SQL),
    ("ts_all_modes", TS.ts_all_modes, R.TS_ALL_MODES_SQL),
    ("ts_totalvlabeled", TS.ts_totalvlabeled, R.TS_TOTALVLABELED_SQL),
    ("user_day_totals", TS.user_day_totals, R.USER_DAY_TOTALS_SQL),
    ("ts_mode_share", TS.ts_mode_share, R.TS_MODE_SHARE_SQL),
    ("ts_mode_miles", TS.ts_mode_miles, R.TS_MODE_MILES_SQL),
    ("ts_mode_miles_user", TS.ts_mode_miles_user, R.TS_MODE_MILES_USER_SQL),
    ("ts_mode_trips_proportion", TS.ts_mode_trips_proportion, R.TS_MODE_TRIPS_PROPORTION_SQL),
    ("ts_mode_miles_proportion", TS.ts_mode_miles_proportion, R.TS_MODE_MILES_PROPORTION_SQL),
    ("ts_mode_trip_individual_variation", TS.ts_mode_trip_individual_variation,
     R.TS_MODE_TRIP_INDIVIDUAL_VARIATION_SQL),
    ("ts_mode_mile_individual_variation", TS.ts_mode_mile_individual_variation,
     R.TS_MODE_MILE_INDIVIDUAL_VARIATION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", MORE, ids=[c[0] for c in MORE])
def test_more_matches_sql(spark, sf001, name, fn, sql):
    problem = compare(fn(spark, sf001), sql, sf001)
    assert problem is None, f"{name}: {problem}"
