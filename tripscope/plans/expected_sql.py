"""Independent DuckDB SQL stating what several reports return.

The tests run each statement over the same Parquet tables (registered as
views under their table names) and compare it with the Spark report.  The
statements are written from the report definitions, not from the Spark code,
so they catch mistakes in either.
"""

from __future__ import annotations

# Participant trips: non-tester participants, each trip once, with the program.
_PTRIPS = """
ptrips AS (
  SELECT t.*, split_part(p.token, '_', 1) AS program
  FROM (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1) t
  JOIN (SELECT * FROM participants WHERE NOT contains(token, '_test_')) p USING (user_id)
)"""

_MENU = """
mode_menu AS (SELECT value, any_value(coalesce(base_mode, baseMode, 'UNKNOWN')) AS base
              FROM label_options WHERE kind = 'MODE' GROUP BY value),
purpose_menu AS (SELECT DISTINCT value FROM label_options WHERE kind = 'PURPOSE'),
replaced_menu AS (SELECT DISTINCT value FROM label_options WHERE kind = 'REPLACED_MODE')"""


def _bucketed(src: str, base_when: str = "TRUE") -> str:
    return f"""
SELECT s.*, s.distance * 0.00062 AS miles,
  CASE WHEN mm.value IS NOT NULL THEN s.mode_confirm ELSE 'other' END AS mode_confirm_w_other,
  CASE WHEN pm.value IS NOT NULL THEN s.purpose_confirm ELSE 'other' END AS purpose_confirm_w_other,
  CASE WHEN rm.value IS NOT NULL THEN s.replaced_mode ELSE 'other' END AS replaced_mode_w_other,
  CASE WHEN s.mode_confirm IS NULL OR NOT ({base_when}) THEN NULL ELSE coalesce(mm.base, 'UNKNOWN') END AS base_mode
FROM {src} s
LEFT JOIN mode_menu mm ON mm.value = s.mode_confirm
LEFT JOIN purpose_menu pm ON pm.value = s.purpose_confirm
LEFT JOIN replaced_menu rm ON rm.value = s.replaced_mode"""


_VIEWS = f"""WITH {_PTRIPS},{_MENU},
labeled_raw AS (
  SELECT * EXCLUDE (mode_confirm0, replaced0), mode_confirm0 AS mode_confirm,
         CASE WHEN replaced0 IS NOT DISTINCT FROM 'same_mode' THEN mode_confirm0 ELSE replaced0 END AS replaced_mode
  FROM (SELECT *, user_input['mode_confirm'] AS mode_confirm0, user_input['purpose_confirm'] AS purpose_confirm,
               user_input['replaced_mode'] AS replaced0
        FROM ptrips WHERE coalesce(cardinality(user_input), 0) > 0)
  WHERE NOT (mode_confirm0 IS NOT DISTINCT FROM 'pilot_ebike'
             AND (replaced0 IS NOT DISTINCT FROM 'pilot_ebike' OR replaced0 IS NOT DISTINCT FROM 'same_mode'))
),
labeled AS ({_bucketed('labeled_raw')}),
inf0 AS (
  SELECT *, coalesce(cardinality(user_input), 0) > 0 AS from_user,
         list_max(list_transform(inferred_labels, lambda x: x.p)) AS best_p
  FROM ptrips WHERE coalesce(cardinality(user_input), 0) > 0 OR coalesce(len(inferred_labels), 0) > 0
),
inf1 AS (
  SELECT *, CASE WHEN from_user THEN user_input
                 ELSE list_filter(inferred_labels, lambda x: x.p = best_p)[1].labels END AS lbl
  FROM inf0 WHERE from_user OR best_p > confidence_threshold
),
inferred_raw AS (
  SELECT * EXCLUDE (source), lbl['mode_confirm'] AS mode_confirm, lbl['purpose_confirm'] AS purpose_confirm,
         lbl['replaced_mode'] AS replaced_mode,
         CASE WHEN from_user THEN 'user' ELSE 'prediction' END AS source
  FROM inf1 WHERE lbl['mode_confirm'] IS DISTINCT FROM 'uncertain'
),
inferred AS ({_bucketed('inferred_raw', 'from_user')}),
sensed0 AS (
  SELECT *, list_max(list_transform(sensed_distances, lambda x: x.metres)) AS top_m FROM ptrips
),
sensed1 AS (
  SELECT *, CASE WHEN coalesce(len(sensed_distances), 0) = 0 OR top_m IS NULL THEN 'INVALID'
                 ELSE list_filter(sensed_distances, lambda x: x.metres = top_m)[1].mode END AS raw_mode
  FROM sensed0
),
sensed AS (
  SELECT *, distance * 0.00062 AS miles,
    CASE WHEN (CASE WHEN raw_mode = 'ON_FOOT' THEN 'WALKING' ELSE raw_mode END)
              IN ('WALKING', 'BICYCLING', 'IN_VEHICLE', 'AIR_OR_HSR', 'UNKNOWN', 'INVALID')
         THEN (CASE WHEN raw_mode = 'ON_FOOT' THEN 'WALKING' ELSE raw_mode END) ELSE 'OTHER' END AS primary_mode
  FROM sensed1
),
beacon0 AS (
  SELECT *, list_max(list_transform(beacon_distances, lambda x: x.metres)) AS top_b
  FROM ptrips WHERE beacon_distances IS NOT NULL
),
beacon AS (
  SELECT *, distance * 0.00062 AS miles,
    CASE WHEN len(beacon_distances) = 0 OR top_b IS NULL THEN 'INVALID'
         ELSE list_filter(beacon_distances, lambda x: x.metres = top_b)[1].mode END AS primary_mode
  FROM beacon0
)"""

_PERIODS = "UNNEST([printf('%04d-%02d', year, month), 'all']) AS pp(period)"


def _shares(stacked: str, value: str, keys: str = "view",
            other: str = "CASE WHEN view = 'sensed' THEN 'OTHER' ELSE 'other' END",
            per_period: bool = False, tail: str | None = None) -> str:
    """Unfolded and folded share rows of a stacked (keys, label, distance,
    miles, year, month) relation; with ``per_period`` it already has a period."""
    source = "stacked" if per_period else f"stacked, {_PERIODS}"
    final = tail or f"SELECT period, {keys}, folded, label, value, percent FROM shares_out"
    return f""",
stacked AS ({stacked}),
tot AS (SELECT period, {keys}, label, {value} AS value FROM {source} GROUP BY ALL),
pct AS (
  SELECT *, round_even(value * 100.0::DOUBLE / sum(value) OVER (PARTITION BY period, {keys}) * 10, 0) / 10 AS percent,
         {other} AS oth
  FROM tot
),
folded AS (
  SELECT period, {keys}, label, value, percent FROM pct WHERE percent > 2.0 AND label <> oth
  UNION ALL
  SELECT period, {keys}, oth,
         coalesce(max(value) FILTER (WHERE label = oth AND percent > 2.0), 0)
           + coalesce(sum(value) FILTER (WHERE percent <= 2.0), 0),
         round_even((coalesce(max(percent) FILTER (WHERE label = oth AND percent > 2.0), 0)
           + coalesce(sum(percent) FILTER (WHERE percent <= 2.0), 0)) * 10, 0) / 10
  FROM pct GROUP BY period, {keys}, oth
  HAVING bool_or(label = oth) OR coalesce(max(value) FILTER (WHERE label = oth AND percent > 2.0), 0)
           + coalesce(sum(value) FILTER (WHERE percent <= 2.0), 0) > 0
),
shares_out AS (
  SELECT period, {keys}, false AS folded, label, value, percent FROM pct
  UNION ALL
  SELECT period, {keys}, true AS folded, label, value, percent FROM folded
)
{final}"""


_THREE = """
  SELECT 'labeled' AS view, mode_confirm_w_other AS label, distance, miles, year, month FROM labeled
  UNION ALL SELECT 'inferred', mode_confirm_w_other, distance, miles, year, month FROM inferred
  UNION ALL SELECT 'sensed', primary_mode, distance, miles, year, month FROM sensed"""

NTRIPS_TOTAL_SQL = _VIEWS + _shares(_THREE, "count(distance)")

TOTAL_TRIP_LENGTH_SQL = _VIEWS + _shares(_THREE, "coalesce(sum(miles), 0.0)")

TOTAL_TRIP_LENGTH_LAND_SQL = _VIEWS + _shares("""
  SELECT 'labeled' AS view, mode_confirm_w_other AS label, distance, miles, year, month FROM labeled
    WHERE base_mode IS DISTINCT FROM 'AIR'
  UNION ALL SELECT 'inferred', mode_confirm_w_other, distance, miles, year, month FROM inferred
    WHERE base_mode IS DISTINCT FROM 'AIR'
  UNION ALL SELECT 'sensed', primary_mode, distance, miles, year, month FROM sensed
    WHERE primary_mode IS DISTINCT FROM 'AIR_OR_HSR'""", "coalesce(sum(miles), 0.0)")

NTRIPS_COMMUTE_MODE_CONFIRM_SQL = _VIEWS + _shares("""
  SELECT 'labeled' AS view, mode_confirm_w_other AS label, distance, miles, year, month FROM labeled
    WHERE purpose_confirm = 'work'
  UNION ALL SELECT 'inferred', mode_confirm_w_other, distance, miles, year, month FROM inferred
    WHERE purpose_confirm = 'work'""", "count(distance)")

NTRIPS_PURPOSE_SQL = _VIEWS + _shares("""
  SELECT 'labeled' AS view, purpose_confirm_w_other AS label, distance, miles, year, month FROM labeled
  UNION ALL SELECT 'inferred', purpose_confirm_w_other, distance, miles, year, month FROM inferred""",
                                      "count(distance)")


def _studied(label: str) -> str:
    return f"""
  SELECT 'labeled' AS view, {label} AS label, distance, miles, year, month FROM labeled
    WHERE mode_confirm = 'e-bike'
  UNION ALL SELECT 'inferred', {label}, distance, miles, year, month FROM inferred
    WHERE mode_confirm = 'e-bike'"""


NTRIPS_MODE_PURPOSE_SQL = _VIEWS + _shares(_studied("purpose_confirm_w_other"), "count(distance)")
NTRIPS_MODE_TOTAL_SQL = _VIEWS + _shares(_studied("replaced_mode_w_other"), "count(distance)")
TOTAL_TRIP_LENGTH_MODE_REPLACED_MODE_SQL = _VIEWS + _shares(_studied("replaced_mode_w_other"),
                                                            "coalesce(sum(miles), 0.0)")

MODE_SHARE_BY_PROGRAM_SQL = _VIEWS + _shares(
    "SELECT program, mode_confirm_w_other AS label, distance, miles, year, month FROM labeled",
    "count(distance)", keys="program", other="'other'")


def _mean_length(src: str, label: str) -> str:
    return f"""
SELECT period, {label} AS label, count(distance) AS trips, coalesce(sum(miles), 0.0) AS total_miles,
       sum(miles) / count(distance) AS mean_miles
FROM {src}, {_PERIODS}
GROUP BY ALL HAVING count(distance) >= 3"""


AVERAGE_MILES_MODE_CONFIRM_SQL = _VIEWS + _mean_length("labeled", "mode_confirm_w_other")
AVERAGE_MILES_SENSED_MODE_SQL = _VIEWS + _mean_length("sensed", "primary_mode")
AVERAGE_MILES_REPLACED_MODE_SQL = _VIEWS + _mean_length(
    "(SELECT * FROM labeled WHERE mode_confirm = 'e-bike')", "replaced_mode_w_other")


def _per_day(src: str) -> str:
    return f"SELECT period, day, count(*) AS trips FROM {src}, {_PERIODS} GROUP BY ALL"


def _per_weekday(src: str) -> str:
    return f"""
SELECT period, weekday AS weekday_index,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday + 1] AS weekday,
       count(*) AS trips
FROM {src}, {_PERIODS} GROUP BY ALL"""


NTRIPS_PER_DAY_SQL = _VIEWS + _per_day("labeled")
NTRIPS_PER_WEEKDAY_SQL = _VIEWS + _per_weekday("labeled")
NTRIPS_SENSED_PER_DAY_SQL = _VIEWS + _per_day("sensed")
NTRIPS_SENSED_PER_WEEKDAY_SQL = _VIEWS + _per_weekday("sensed")
NTRIPS_MODE_PER_DAY_SQL = _VIEWS + _per_day("(SELECT * FROM labeled WHERE mode_confirm = 'e-bike')")
NTRIPS_MODE_PER_WEEKDAY_SQL = _VIEWS + _per_weekday("(SELECT * FROM labeled WHERE mode_confirm = 'e-bike')")

_CUTOFFS = f""",
cutoffs AS (
  SELECT period, count(distance) AS trips, coalesce(quantile_cont(distance, 0.8), 0.0) AS cutoff_m
  FROM sensed, {_PERIODS} GROUP BY period
)"""

TRIP_DISTANCE_QUANTILE_SQL = _VIEWS + _CUTOFFS + """
SELECT period, trips, cutoff_m AS quantile_m, round_even(cutoff_m * 0.00062 * 10, 0) / 10 AS quantile_miles
FROM cutoffs"""

NTRIPS_UNDER80_SQL = _VIEWS + _CUTOFFS + _shares(
    f"""SELECT s.*, pp.period FROM ({_THREE}) s, {_PERIODS}
        JOIN cutoffs c ON c.period = pp.period WHERE s.distance <= c.cutoff_m""",
    "count(distance)", per_period=True,
    tail="""SELECT o.period, view, folded, label, value, percent, c.cutoff_m,
                   round_even(c.cutoff_m * 0.00062 * 10, 0) / 10 AS cutoff_miles
            FROM shares_out o JOIN cutoffs c ON c.period = o.period""")

# Views and dimension tables.

LABELED_TRIPS_SQL = _VIEWS + """
SELECT trip_id, user_id, year, month, day, weekday, distance, miles, mode_confirm, purpose_confirm,
       replaced_mode, mode_confirm_w_other, purpose_confirm_w_other, replaced_mode_w_other, base_mode
FROM labeled"""

INFERRED_TRIPS_SQL = _VIEWS + """
SELECT trip_id, user_id, year, month, day, weekday, distance, miles, source, mode_confirm, purpose_confirm,
       replaced_mode, mode_confirm_w_other, purpose_confirm_w_other, replaced_mode_w_other, base_mode
FROM inferred"""

SENSED_TRIPS_SQL = _VIEWS + """
SELECT trip_id, user_id, year, month, day, weekday, distance, miles, raw_mode, primary_mode FROM sensed"""

BEACON_TRIPS_SQL = _VIEWS + """
SELECT trip_id, user_id, year, month, day, weekday, distance, miles, primary_mode FROM beacon"""

PARTICIPANT_TRIPS_SQL = "WITH " + _PTRIPS + """
SELECT trip_id, user_id, program, write_ts, start_ts, year, month, day, weekday, distance, duration FROM ptrips"""

REGISTERED_PARTICIPANTS_SQL = """
SELECT user_id, token, split_part(token, '_', 1) AS program, false AS is_tester
FROM participants WHERE NOT contains(token, '_test_')"""

LABEL_DIMENSION_SQL = """
WITH opts AS (
  SELECT kind, value, any_value(ordinal) AS ordinal, any_value(display) AS display,
         any_value(coalesce(base_mode, baseMode, 'UNKNOWN')) AS base_mode
  FROM label_options GROUP BY kind, value
),
dim AS (
  SELECT * FROM opts
  UNION ALL
  SELECT kind, 'other', max(ordinal) + 1, 'Other', 'UNKNOWN' FROM opts
  GROUP BY kind HAVING NOT bool_or(value = 'other')
)
SELECT d.kind, d.value, d.ordinal, d.base_mode,
       CASE WHEN d.kind = 'REPLACED_MODE' THEN coalesce(m.base_mode, 'UNKNOWN') ELSE d.base_mode END
         AS replaced_base_mode,
       d.display
FROM dim d LEFT JOIN dim m ON m.kind = 'MODE' AND m.value = d.value"""

REPORT_MONTHS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, year, month FROM trips),
m AS (SELECT year, month, count(*) AS trips FROM t GROUP BY ALL),
b AS (SELECT min(make_date(year, month, 1)) AS lo, max(make_date(year, month, 1)) AS hi FROM m),
cal AS (SELECT year(d)::INT AS year, month(d)::INT AS month
        FROM b, UNNEST(generate_series(lo, hi, INTERVAL 1 MONTH)) AS g(d))
SELECT printf('%04d-%02d', c.year, c.month) AS period, c.year, c.month, coalesce(m.trips, 0) AS trips
FROM cal c LEFT JOIN m USING (year, month)
UNION ALL
SELECT 'all', NULL, NULL, (SELECT count(*) FROM t)"""

# Footprints and impacts.

_FOOTPRINTS = """,
fp AS (
  SELECT l.*,
    l.distance / 1000.0 * a.kwh_per_km AS actual_kwh,
    l.distance / 1000.0 * r.kwh_per_km AS replaced_kwh,
    (l.distance / 1000.0 * a.kg_co2_per_km) * 2.20462 AS actual_co2_lb,
    (l.distance / 1000.0 * r.kg_co2_per_km) * 2.20462 AS replaced_co2_lb
  FROM labeled l
  LEFT JOIN intensities a ON a.mode = l.mode_confirm
  LEFT JOIN intensities r ON r.mode = l.replaced_mode
),
fpi AS (
  SELECT *, round_even((replaced_kwh - actual_kwh) * 1000, 0) / 1000 AS energy_impact,
            round_even((replaced_co2_lb - actual_co2_lb) * 1000, 0) / 1000 AS co2_impact_lb
  FROM fp
)"""

TRIP_FOOTPRINTS_SQL = _VIEWS + _FOOTPRINTS + """
SELECT trip_id, user_id, mode_confirm, replaced_mode, actual_kwh, replaced_kwh, actual_co2_lb, replaced_co2_lb,
       energy_impact, co2_impact_lb
FROM fpi"""


def _sketch(impact: str) -> str:
    return _VIEWS + _FOOTPRINTS + f""",
g AS (
  SELECT period, replaced_mode_w_other AS label,
         coalesce(sum(round_even({impact} * 1000, 0)::BIGINT), 0) AS t, avg({impact}) AS mean
  FROM fpi, {_PERIODS} WHERE mode_confirm = 'e-bike' GROUP BY ALL
)
SELECT period, label, t / 1000.0 AS total, mean, t > 0 AS saving,
       round_even(sum(t) OVER (PARTITION BY period) / 10.0, 0) / 100 AS net_total
FROM g"""


SKETCH_ENERGY_IMPACT_MODE_SQL = _sketch("energy_impact")
SKETCH_CO2IMPACT_MODE_SQL = _sketch("co2_impact_lb")

IMPACT_BY_PROGRAM_SQL = _VIEWS + _FOOTPRINTS + f"""
SELECT program, period, count(*) AS trips,
       round_even(coalesce(sum(round_even(energy_impact * 1000, 0)::BIGINT), 0) / 10.0, 0) / 100 AS energy_total,
       round_even(coalesce(sum(round_even(co2_impact_lb * 1000, 0)::BIGINT), 0) / 10.0, 0) / 100 AS co2_total_lb,
       count(*) FILTER (WHERE energy_impact IS NULL OR co2_impact_lb IS NULL) AS unmatched
FROM fpi, {_PERIODS} WHERE mode_confirm = 'e-bike' GROUP BY ALL"""

# Daily series, written over the dense user x date (x mode) grid.

_DAILY = f""",
lab AS (SELECT *, make_date(year, month, day) AS date FROM fpi),
labp AS (SELECT lab.*, pp.period FROM lab, {_PERIODS}),
g_users AS (SELECT DISTINCT period, user_id FROM labp),
g_dates AS (SELECT DISTINCT period, date FROM labp)"""

TS_USERS_SQL = _VIEWS + _FOOTPRINTS + _DAILY + """
SELECT period, date, count(DISTINCT user_id) AS active_users FROM labp GROUP BY ALL"""

TS_EMISSIONS_USER_SQL = _VIEWS + _FOOTPRINTS + _DAILY + """
SELECT period, date, sum(coalesce(actual_co2_lb, 0)) AS co2_lb, count(DISTINCT user_id) AS active_users,
       sum(coalesce(actual_co2_lb, 0)) / count(DISTINCT user_id) AS value
FROM labp GROUP BY ALL"""

TS_ENERGY_USER_SQL = _VIEWS + _FOOTPRINTS + _DAILY + """
SELECT period, date, sum(coalesce(actual_kwh, 0)) AS kwh, count(DISTINCT user_id) AS active_users,
       sum(coalesce(actual_kwh, 0)) / count(DISTINCT user_id) AS value
FROM labp GROUP BY ALL"""

SERIES_EXTREMES_SQL = _VIEWS + _FOOTPRINTS + _DAILY + """,
s AS (SELECT period, date, sum(coalesce(actual_co2_lb, 0)) / count(DISTINCT user_id) AS value FROM labp GROUP BY ALL)
SELECT period, min(value) AS min_value, arg_min(date, (value, date)) AS min_date,
       max(value) AS max_value, arg_min(date, (-value, date)) AS max_date
FROM s GROUP BY period"""

TS_EMISSIONS_VMT_SQL = _VIEWS + _FOOTPRINTS + _DAILY + """,
ud AS (SELECT period, user_id, date, sum(coalesce(actual_co2_lb, 0)) AS co2 FROM labp GROUP BY ALL),
grid AS (
  SELECT u.period, u.user_id, d.date, coalesce(ud.co2, 0) AS co2
  FROM g_users u JOIN g_dates d USING (period) LEFT JOIN ud USING (period, user_id, date)
),
sm AS (
  SELECT *, avg(co2) OVER (PARTITION BY period, user_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS smooth
  FROM grid
)
SELECT period, date, avg(CASE WHEN smooth = 0 THEN 0 ELSE co2 / smooth END) AS co2_over_smoothed_co2
FROM sm GROUP BY ALL"""

TS_ALL_MODES_SQL = _VIEWS + _FOOTPRINTS + _DAILY + """,
g_modes AS (SELECT DISTINCT period, mode_confirm_w_other AS label FROM labp),
c AS (SELECT period, user_id, date, mode_confirm_w_other AS label, count(*) AS trips FROM labp GROUP BY ALL),
grid AS (
  SELECT u.period, u.user_id, d.date, m.label, coalesce(c.trips, 0) AS trips
  FROM g_users u JOIN g_dates d USING (period) JOIN g_modes m USING (period)
  LEFT JOIN c USING (period, user_id, date, label)
),
sm AS (
  SELECT *, avg(trips) OVER (PARTITION BY period, user_id, label ORDER BY date
                             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS smooth
  FROM grid
),
per AS (SELECT period, date, label, sum(smooth) AS smoothed_trips FROM sm GROUP BY ALL)
SELECT period, date, label, smoothed_trips,
       smoothed_trips / sum(smoothed_trips) OVER (PARTITION BY period, date) AS share
FROM per QUALIFY label NOT IN ('other', 'not_a_trip')"""

TS_TOTALVLABELED_SQL = _VIEWS + f""",
d AS (
  SELECT period, 'labeled' AS view, make_date(year, month, day) AS date, count(*) AS trips
  FROM labeled, {_PERIODS} GROUP BY ALL
  UNION ALL
  SELECT period, 'sensed', make_date(year, month, day), count(*) FROM sensed, {_PERIODS} GROUP BY ALL
)
SELECT period, view, date, trips,
       avg(trips) OVER (PARTITION BY period, view ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS trips_smoothed
FROM d"""

USER_DAY_TOTALS_SQL = _VIEWS + _FOOTPRINTS + """
SELECT user_id, make_date(year, month, day) AS date, mode_confirm_w_other AS mode, count(*) AS trips,
       coalesce(sum(miles), 0) AS miles, coalesce(sum(actual_kwh), 0) AS kwh,
       coalesce(sum(actual_co2_lb), 0) AS co2_lb
FROM fpi GROUP BY ALL"""

# Studied-mode series on the dense users x dates x known-raw-modes grid.
_MODE_GRID = _VIEWS + _FOOTPRINTS + _DAILY + """,
g_modes AS (SELECT DISTINCT period, mode_confirm AS mode FROM labp WHERE mode_confirm IS NOT NULL),
c AS (SELECT period, user_id, date, mode_confirm AS mode, count(*) AS trips,
             coalesce(sum(miles), 0) AS miles
      FROM labp WHERE mode_confirm IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT u.period, u.user_id, d.date, m.mode, coalesce(c.trips, 0) AS trips, coalesce(c.miles, 0) AS miles
  FROM g_users u JOIN g_dates d USING (period) JOIN g_modes m USING (period)
  LEFT JOIN c USING (period, user_id, date, mode)
),
sm AS (
  SELECT *,
    avg(trips) OVER w AS trips_smooth, avg(miles) OVER w AS miles_smooth
  FROM grid
  WINDOW w AS (PARTITION BY period, user_id, mode ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
has_mode AS (SELECT DISTINCT period FROM labp WHERE mode_confirm = 'e-bike'),
active AS (SELECT period, date, count(DISTINCT user_id) AS active_users FROM labp GROUP BY ALL)"""

TS_MODE_SHARE_SQL = _MODE_GRID + """
SELECT period, date, sum(trips_smooth) AS value
FROM sm WHERE mode = 'e-bike' AND period IN (SELECT period FROM has_mode) GROUP BY ALL"""

TS_MODE_MILES_SQL = _MODE_GRID + """
SELECT period, date, sum(miles) AS miles
FROM sm WHERE mode = 'e-bike' AND period IN (SELECT period FROM has_mode) GROUP BY ALL"""

TS_MODE_MILES_USER_SQL = _MODE_GRID + """
SELECT s.period, s.date, sum(miles) AS miles, any_value(a.active_users) AS active_users,
       sum(miles) / any_value(a.active_users) AS value
FROM sm s JOIN active a USING (period, date)
WHERE mode = 'e-bike' AND s.period IN (SELECT period FROM has_mode) GROUP BY ALL"""


def _proportion_sql(col: str) -> str:
    return _MODE_GRID + f"""
SELECT period, date,
       CASE WHEN sum({col}) = 0 THEN NULL ELSE sum({col}) FILTER (WHERE mode = 'e-bike') / sum({col}) END
         AS proportion
FROM sm WHERE period IN (SELECT period FROM has_mode) GROUP BY ALL"""


TS_MODE_TRIPS_PROPORTION_SQL = _proportion_sql("trips_smooth")
TS_MODE_MILES_PROPORTION_SQL = _proportion_sql("miles_smooth")


def _variation_sql(col: str) -> str:
    return _MODE_GRID + f""",
per_user AS (
  SELECT period, date, user_id, sum({col}) FILTER (WHERE mode = 'e-bike') AS num, sum({col}) AS den
  FROM sm WHERE period IN (SELECT period FROM has_mode) GROUP BY ALL
),
shares AS (SELECT period, date, num / den AS share FROM per_user WHERE den <> 0)
SELECT period, date, count(*) AS users, avg(share) AS mean_share,
       CASE WHEN count(*) >= 2 THEN avg(share) - 1.96 * stddev_samp(share) / sqrt(count(*)) END AS lower,
       CASE WHEN count(*) >= 2 THEN avg(share) + 1.96 * stddev_samp(share) / sqrt(count(*)) END AS upper
FROM shares GROUP BY ALL"""


TS_MODE_TRIP_INDIVIDUAL_VARIATION_SQL = _variation_sql("trips_smooth")
TS_MODE_MILE_INDIVIDUAL_VARIATION_SQL = _variation_sql("miles_smooth")

# Participation, coverage and diagnostics.

_LABELED_FLAG = "coalesce(cardinality(user_input), 0) > 0"
_CLEAN_FLAG = (f"({_LABELED_FLAG} AND NOT (user_input['mode_confirm'] IS NOT DISTINCT FROM 'pilot_ebike' AND "
               "(user_input['replaced_mode'] IS NOT DISTINCT FROM 'pilot_ebike' OR "
               "user_input['replaced_mode'] IS NOT DISTINCT FROM 'same_mode')))")

LABELING_RATE_BY_PROGRAM_SQL = "WITH " + _PTRIPS + f"""
SELECT program, count(*) AS total_trips, count(*) FILTER (WHERE {_LABELED_FLAG}) AS labeled_trips,
       100.0::DOUBLE * count(*) FILTER (WHERE {_LABELED_FLAG}) / count(*) AS label_pct
FROM ptrips GROUP BY program"""

_BY_USER = "WITH " + _PTRIPS + f""",
by_user AS (
  SELECT program, user_id, count(*) AS total_trips,
         nullif(count(*) FILTER (WHERE {_LABELED_FLAG}), 0) AS labeled_trips
  FROM ptrips GROUP BY program, user_id
),
rates AS (SELECT *, 100.0::DOUBLE * labeled_trips / total_trips AS label_pct FROM by_user)"""

LABELING_RATE_BY_USER_SQL = _BY_USER + "\nSELECT * FROM rates"

LABELING_RATE_SPREAD_SQL = _BY_USER + """,
q AS (
  SELECT program, count(*) AS users, quantile_cont(label_pct, 0.25) AS q1, quantile_cont(label_pct, 0.5) AS median,
         quantile_cont(label_pct, 0.75) AS q3
  FROM rates WHERE label_pct IS NOT NULL GROUP BY program
),
w AS (
  SELECT q.program, min(label_pct) FILTER (WHERE label_pct >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(label_pct) FILTER (WHERE label_pct <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM rates r JOIN q USING (program) WHERE label_pct IS NOT NULL GROUP BY q.program
)
SELECT q.*, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM rates r WHERE r.program = q.program AND r.label_pct IS NOT NULL
          AND (r.label_pct < w.whisker_low OR r.label_pct > w.whisker_high)) AS outliers
FROM q JOIN w USING (program)"""

LABEL_AVAILABILITY_SQL = "WITH " + _PTRIPS + f""",
g AS (
  SELECT grp, user_id, {_LABELED_FLAG} AS lab, coalesce(len(inferred_labels), 0) > 0 AS pred
  FROM ptrips, UNNEST([program, 'all', CASE WHEN program <> 'stage' THEN 'real_programs' END]) AS u(grp)
  WHERE grp IS NOT NULL
)
SELECT grp, count(*) AS trips, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE lab) AS labeled_trips, count(DISTINCT user_id) FILTER (WHERE lab) AS labeled_users,
       count(*) FILTER (WHERE NOT lab) AS unlabeled_trips,
       count(DISTINCT user_id) FILTER (WHERE NOT lab) AS unlabeled_users,
       count(*) FILTER (WHERE NOT lab AND pred) AS unlabeled_with_prediction,
       count(*) FILTER (WHERE NOT lab AND NOT pred) AS unlabeled_without_prediction
FROM g GROUP BY grp"""

OS_VERSIONS_SQL = """
WITH p AS (SELECT user_id, split_part(token, '_', 1) AS program FROM participants WHERE NOT contains(token, '_test_')),
f AS (
  SELECT pr.curr_platform AS platform, pr.client_os_version AS os_version, p.program
  FROM profiles pr JOIN p USING (user_id)
  WHERE pr.curr_platform IS NOT NULL AND pr.client_os_version IS NOT NULL
)
SELECT 'all' AS scope, platform, os_version, count(*) AS users FROM f GROUP BY ALL
UNION ALL
SELECT 'non_stage', platform, os_version, count(*) FROM f WHERE program <> 'stage' GROUP BY ALL"""

_ENTRY_USERS = """
esu AS (
  SELECT e.*, CASE WHEN regexp_full_match(c, '[0-9a-fA-F]{32}')
                   THEN lower(c[1:8] || '-' || c[9:12] || '-' || c[13:16] || '-' || c[17:20] || '-' || c[21:32])
              END AS user_id
  FROM (SELECT *, replace(trim(replace(replace(user_ref, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS c
        FROM entry_survey) e
)"""

ENTRY_SURVEY_USERS_SQL = "WITH " + _ENTRY_USERS + """
SELECT response_id, user_ref, user_id, coalesce(user_id IN (SELECT user_id FROM participants), false) AS is_participant
FROM esu"""

ACTIVITY_SPAN_SQL = "WITH " + _PTRIPS + "," + _ENTRY_USERS + """
SELECT user_id, count(*) AS trips, min(start_ts) AS first_start_ts, max(start_ts) AS last_start_ts
FROM ptrips WHERE user_id IN (SELECT user_id FROM esu WHERE income_band = '>150k' AND user_id IS NOT NULL)
GROUP BY user_id"""

PREFIX_TOKENS_SQL = "WITH " + _ENTRY_USERS + """
SELECT user_id, token,
       CASE WHEN user_id IN (SELECT user_id FROM esu WHERE user_id IS NOT NULL) AND NOT starts_with(token, 'harbor_')
            THEN 'harbor_' || token ELSE token END AS new_token,
       CASE WHEN user_id IN (SELECT user_id FROM esu WHERE user_id IS NOT NULL) AND NOT starts_with(token, 'harbor_')
            THEN true ELSE false END AS changed
FROM participants"""

USER_MODE_ADOPTION_SQL = "WITH " + _PTRIPS + f""",
u AS (
  SELECT user_id, count(*) AS all_trips, count(*) FILTER (WHERE {_CLEAN_FLAG}) AS labeled_trips,
         count(*) FILTER (WHERE {_CLEAN_FLAG} AND user_input['mode_confirm'] = 'e-bike') AS mode_trips
  FROM ptrips GROUP BY user_id
)
SELECT *, 100.0::DOUBLE * labeled_trips / all_trips AS pct_labeled,
       CASE WHEN labeled_trips > 0 THEN 100.0::DOUBLE * mode_trips / labeled_trips END AS pct_mode
FROM u"""

USER_MONTH_SUMMARY_SQL = _VIEWS + _FOOTPRINTS + f""",
base AS (
  SELECT user_id, printf('%04d-%02d', year, month) AS period, count(*) AS trips,
         count(*) FILTER (WHERE {_CLEAN_FLAG}) AS labeled,
         coalesce(sum(distance * 0.00062), 0) AS miles, count(DISTINCT make_date(year, month, day)) AS active_days
  FROM ptrips GROUP BY ALL
),
fp_sum AS (
  SELECT user_id, printf('%04d-%02d', year, month) AS period, sum(actual_kwh) AS kwh, sum(actual_co2_lb) AS co2_lb
  FROM fpi GROUP BY ALL
)
SELECT b.*, coalesce(f.kwh, 0) AS kwh, coalesce(f.co2_lb, 0) AS co2_lb
FROM base b LEFT JOIN fp_sum f USING (user_id, period)"""

VIEW_COVERAGE_SQL = _VIEWS + f""",
before AS (SELECT period, count(*) AS trips_before, count(DISTINCT user_id) AS users_before
           FROM ptrips, {_PERIODS} GROUP BY period),
after_rows AS (
  SELECT 'labeled' AS view, user_id, year, month FROM labeled
  UNION ALL SELECT 'inferred', user_id, year, month FROM inferred
  UNION ALL SELECT 'sensed', user_id, year, month FROM sensed
),
after AS (SELECT period, view, count(*) AS trips_after, count(DISTINCT user_id) AS users_after
          FROM after_rows, {_PERIODS} GROUP BY ALL),
grid AS (SELECT b.*, v.view FROM before b, (VALUES ('labeled'), ('inferred'), ('sensed')) v(view))
SELECT g.period, g.view, g.trips_before, g.users_before, coalesce(a.trips_after, 0) AS trips_after,
       coalesce(a.users_after, 0) AS users_after,
       round_even(coalesce(a.trips_after, 0) * 100.0::DOUBLE / g.trips_before * 10, 0) / 10 AS pct_trips,
       round_even(coalesce(a.trips_after, 0) * 100.0::DOUBLE / g.trips_before * 10, 0) / 10 AS pct_of_sensed
FROM grid g LEFT JOIN after a USING (period, view)"""

VIEW_DIAGNOSTICS_SQL = "WITH " + _PTRIPS + f""",
t AS (SELECT DISTINCT trip_id, year, month FROM trips),
m AS (SELECT DISTINCT year, month FROM t),
b AS (SELECT min(make_date(year, month, 1)) AS lo, max(make_date(year, month, 1)) AS hi FROM m),
periods AS (SELECT printf('%04d-%02d', year(d), month(d)) AS period
            FROM b, UNNEST(generate_series(lo, hi, INTERVAL 1 MONTH)) AS g(d)
            UNION ALL SELECT 'all'),
f AS (
  SELECT pp.period, user_id, {_LABELED_FLAG} AS lab, {_CLEAN_FLAG} AS clean,
         user_input['mode_confirm'] AS mode, user_input['purpose_confirm'] AS purpose,
         CASE WHEN user_input['replaced_mode'] IS NOT DISTINCT FROM 'same_mode' THEN user_input['mode_confirm']
              ELSE user_input['replaced_mode'] END AS rep,
         {_LABELED_FLAG} OR coalesce(len(inferred_labels), 0) > 0 AS inferable
  FROM ptrips, {_PERIODS}
),
agg AS (
  SELECT period,
    count(DISTINCT user_id) AS participants_with_trip,
    count(DISTINCT user_id) FILTER (WHERE lab) AS participants_with_labeled_trip,
    count(*) FILTER (WHERE lab) AS trips_with_label,
    count(*) FILTER (WHERE clean AND mode IS NOT NULL) AS trips_with_mode_label,
    count(*) FILTER (WHERE clean AND purpose IS NOT NULL) AS trips_with_purpose_label,
    count(*) FILTER (WHERE clean AND rep IS NOT NULL) AS trips_with_replaced_mode_label,
    count(*) FILTER (WHERE inferable) AS inferred_trips_before_threshold,
    count(DISTINCT user_id) FILTER (WHERE inferable) AS inferred_users_before_threshold,
    count(*) FILTER (WHERE clean AND mode = 'e-bike') AS studied_mode_trips
  FROM f GROUP BY period
),
wide AS (
  SELECT p.period,
    (SELECT count(*) FROM participants WHERE NOT contains(token, '_test_')) AS registered_participants,
    coalesce(participants_with_trip, 0) AS participants_with_trip,
    coalesce(participants_with_labeled_trip, 0) AS participants_with_labeled_trip,
    coalesce(trips_with_label, 0) AS trips_with_label,
    coalesce(trips_with_mode_label, 0) AS trips_with_mode_label,
    coalesce(trips_with_purpose_label, 0) AS trips_with_purpose_label,
    coalesce(trips_with_replaced_mode_label, 0) AS trips_with_replaced_mode_label,
    coalesce(inferred_trips_before_threshold, 0) AS inferred_trips_before_threshold,
    coalesce(inferred_users_before_threshold, 0) AS inferred_users_before_threshold,
    coalesce(studied_mode_trips, 0) AS studied_mode_trips
  FROM periods p LEFT JOIN agg USING (period)
)
UNPIVOT wide ON COLUMNS(* EXCLUDE (period)) INTO NAME counter VALUE value"""

# Maintenance, with the default cutoff: the latest label edit less 30 days.

_CUTOFF = "(SELECT max(write_ts) - 30 * 86400.0 FROM manual_inputs)"
_EDITS = f"""
edits AS (SELECT * FROM manual_inputs QUALIFY row_number() OVER (PARTITION BY input_id) = 1),
dtrips AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1),
late AS (SELECT * FROM edits
         WHERE key IN ('manual/mode_confirm', 'manual/purpose_confirm', 'manual/replaced_mode')
           AND write_ts > {_CUTOFF}),
late_matched AS (
  SELECT l.*, t.trip_id, t.write_ts AS trip_write_ts, t.user_input,
         regexp_replace(l.key, '^manual/', '') AS label_key
  FROM late l LEFT JOIN dtrips t ON t.user_id = l.user_id AND t.start_ts = l.start_ts
)"""

MATCH_INPUTS_SQL = "WITH " + _EDITS + """
SELECT e.input_id, e.user_id, regexp_replace(e.key, '^manual/', '') AS label_key, e.write_ts, t.trip_id
FROM edits e LEFT JOIN dtrips t ON t.user_id = e.user_id AND t.start_ts = e.start_ts"""

ROLLBACK_LABELS_SQL = "WITH " + _EDITS + f""",
keys AS (SELECT trip_id, list_distinct(list(label_key)) AS ks FROM late_matched
         WHERE trip_id IS NOT NULL GROUP BY trip_id),
r AS (
  SELECT t.trip_id, t.user_input,
         list_sort(list_filter(k.ks, lambda x: list_contains(map_keys(t.user_input), x))) AS removed_keys
  FROM dtrips t JOIN keys k USING (trip_id) WHERE t.write_ts <= {_CUTOFF}
)
SELECT trip_id, removed_keys,
       map_from_entries(list_filter(map_entries(user_input), lambda e: NOT list_contains(removed_keys, e.key)))
         AS user_input,
       coalesce(len(list_filter(map_entries(user_input), lambda e: NOT list_contains(removed_keys, e.key))), 0) = 0
         AS fully_reset
FROM r WHERE len(removed_keys) > 0"""

_STAGES = """
match_state AS (SELECT user_id, any_value(last_ts_run) AS match_last_run, any_value(last_processed_ts) AS match_processed
                FROM processing_state WHERE stage = 'USER_INPUT_MATCH_INCOMING' GROUP BY user_id),
confirm_state AS (SELECT user_id, any_value(last_ts_run) AS confirm_last_run,
                         any_value(last_processed_ts) AS confirm_processed
                  FROM processing_state WHERE stage = 'CREATE_CONFIRMED_OBJECTS' GROUP BY user_id)"""

ROLLBACK_PLAN_SQL = "WITH " + _EDITS + "," + _STAGES + """
SELECT p.user_id, (SELECT count(DISTINCT input_id) FROM late l WHERE l.user_id = p.user_id) AS label_edits_after,
       m.match_last_run, m.user_id IS NULL AS match_never_ran,
       c.confirm_last_run, c.user_id IS NULL AS confirm_never_ran
FROM (SELECT DISTINCT user_id FROM participants) p
LEFT JOIN match_state m USING (user_id) LEFT JOIN confirm_state c USING (user_id)"""

AUDIT_LATE_INPUTS_SQL = "WITH " + _EDITS + "," + _STAGES + """
SELECT l.input_id, l.user_id, l.key, l.trip_id,
  CASE WHEN l.trip_id IS NULL THEN
         CASE WHEN c.confirm_processed < l.start_ts THEN 'draft' ELSE 'violation_unmatched' END
       WHEN coalesce(cardinality(l.user_input), 0) = 0 THEN
         CASE WHEN l.trip_write_ts > m.match_processed AND l.trip_write_ts < l.write_ts THEN 'unfilled'
              ELSE 'violation_unfilled' END
       ELSE 'reset' END AS outcome
FROM late_matched l LEFT JOIN match_state m USING (user_id) LEFT JOIN confirm_state c USING (user_id)"""

SNAPSHOT_AS_OF_SQL = f"""
SELECT DISTINCT 'device_entries' AS source_table, _id AS id, metadata.write_ts AS write_ts FROM device_entries
  WHERE metadata.write_ts IS NULL OR metadata.write_ts <= {_CUTOFF}
UNION ALL
SELECT DISTINCT 'trips', trip_id, write_ts FROM trips WHERE write_ts IS NULL OR write_ts <= {_CUTOFF}
UNION ALL
SELECT DISTINCT 'manual_inputs', input_id, write_ts FROM manual_inputs WHERE write_ts IS NULL OR write_ts <= {_CUTOFF}"""

ROWS_TO_REMOVE_SQL = f"""
SELECT 'device_entries' AS source_table, count(DISTINCT _id) FILTER (WHERE metadata.write_ts > {_CUTOFF}) AS rows
FROM device_entries
UNION ALL SELECT 'trips', count(DISTINCT trip_id) FILTER (WHERE write_ts > {_CUTOFF}) FROM trips
UNION ALL SELECT 'manual_inputs', count(DISTINCT input_id) FILTER (WHERE write_ts > {_CUTOFF}) FROM manual_inputs"""

LABELS_IN_FORCE_SQL = """
WITH e AS (SELECT * FROM manual_inputs QUALIFY row_number() OVER (PARTITION BY input_id) = 1)
SELECT user_id, start_ts, key, arg_max(label, (write_ts, input_id)) AS label, max(write_ts) AS write_ts,
       count(*) AS edits
FROM e GROUP BY user_id, start_ts, key"""

# Survey deployments: sensed shares only.

_SENSED_ONLY = "SELECT primary_mode AS label, distance, miles, year, month FROM sensed"

NTRIPS_TOTAL_SURVEY_SQL = _VIEWS + _shares(
    f"SELECT m.measure, s.* FROM ({_SENSED_ONLY}) s, (VALUES ('trips'), ('miles')) m(measure)",
    "count(distance) FILTER (WHERE measure = 'trips')::DOUBLE"
    " + coalesce(sum(miles) FILTER (WHERE measure = 'miles'), 0.0)",
    keys="measure", other="'OTHER'")

TOTAL_TRIP_LENGTH_LAND_SURVEY_SQL = _VIEWS + _shares(
    f"SELECT 'x' AS k, * FROM ({_SENSED_ONLY}) WHERE label IS DISTINCT FROM 'AIR_OR_HSR'",
    "coalesce(sum(miles), 0.0)", keys="k", other="'OTHER'",
    tail="SELECT period, folded, label, value, percent FROM shares_out")

NTRIPS_UNDER80_SURVEY_SQL = _VIEWS + _CUTOFFS + _shares(
    f"""SELECT 'x' AS k, s.*, pp.period FROM ({_SENSED_ONLY}) s, {_PERIODS}
        JOIN cutoffs c ON c.period = pp.period WHERE s.distance <= c.cutoff_m""",
    "count(distance)", keys="k", other="'OTHER'", per_period=True,
    tail="""SELECT o.period, folded, label, value, percent, c.cutoff_m
            FROM shares_out o JOIN cutoffs c ON c.period = o.period""")

# Loading and streaming.

LOAD_TRIPS_SQL = """
SELECT DISTINCT ON (trip_id) trip_id, user_id, write_ts, start_ts, end_ts, year, month, day, weekday, distance,
       duration, user_input
FROM trips
WHERE trip_id IS NOT NULL AND user_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
  AND end_ts >= start_ts AND try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d') IS NOT NULL
  AND weekday BETWEEN 0 AND 6 AND (distance IS NULL OR distance >= 0) AND (duration IS NULL OR duration >= 0)"""

STREAM_DAILY_MODE_COUNTS_SQL = """
SELECT make_date(year, month, day) AS date, coalesce(user_input['mode_confirm'], 'unlabeled') AS mode,
       count(DISTINCT trip_id) AS trips
FROM trips GROUP BY ALL"""

STREAM_LATEST_LABELS_SQL = LABELS_IN_FORCE_SQL

INDIVIDUAL_VARIATION_REPORT_SQL = f"""
WITH adoption AS (SELECT * FROM ({USER_MODE_ADOPTION_SQL}))
SELECT 'pct_labeled' AS measure, count(pct_labeled) AS users, avg(pct_labeled) AS mean,
       quantile_cont(pct_labeled, 0.25) AS q1, quantile_cont(pct_labeled, 0.5) AS median,
       quantile_cont(pct_labeled, 0.75) AS q3
FROM adoption
UNION ALL
SELECT 'pct_mode', count(pct_mode), avg(pct_mode), quantile_cont(pct_mode, 0.25), quantile_cont(pct_mode, 0.5),
       quantile_cont(pct_mode, 0.75)
FROM adoption"""

# Job manifests: rows per report and period of the reports each job publishes.


def _manifest(reports: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS metric, period, count(*) AS rows FROM ({sql}) GROUP BY period"
        for name, sql in reports.items())


REFRESH_GENERIC_METRICS_SQL = _manifest({
    "ntrips_total": NTRIPS_TOTAL_SQL, "ntrips_commute_mode_confirm": NTRIPS_COMMUTE_MODE_CONFIRM_SQL,
    "ntrips_purpose": NTRIPS_PURPOSE_SQL, "ntrips_under80": NTRIPS_UNDER80_SQL,
    "total_trip_length": TOTAL_TRIP_LENGTH_SQL, "total_trip_length_land": TOTAL_TRIP_LENGTH_LAND_SQL,
    "average_miles_mode_confirm": AVERAGE_MILES_MODE_CONFIRM_SQL, "ntrips_per_day": NTRIPS_PER_DAY_SQL,
    "ntrips_per_weekday": NTRIPS_PER_WEEKDAY_SQL, "view_diagnostics": VIEW_DIAGNOSTICS_SQL,
    "view_coverage": VIEW_COVERAGE_SQL})

REFRESH_SENSED_METRICS_SQL = _manifest({
    "average_miles_sensed_mode": AVERAGE_MILES_SENSED_MODE_SQL,
    "ntrips_sensed_per_day": NTRIPS_SENSED_PER_DAY_SQL,
    "ntrips_sensed_per_weekday": NTRIPS_SENSED_PER_WEEKDAY_SQL})

REFRESH_TIMESERIES_METRICS_SQL = _manifest({
    "ts_emissions_user": TS_EMISSIONS_USER_SQL, "ts_energy_user": TS_ENERGY_USER_SQL,
    "ts_emissions_vmt": TS_EMISSIONS_VMT_SQL, "ts_users": TS_USERS_SQL, "ts_all_modes": TS_ALL_MODES_SQL,
    "ts_totalvlabeled": TS_TOTALVLABELED_SQL, "series_extremes": SERIES_EXTREMES_SQL})

REFRESH_MODE_SPECIFIC_METRICS_SQL = _manifest({
    "ntrips_mode_purpose": NTRIPS_MODE_PURPOSE_SQL,
    "total_trip_length_mode_replaced_mode": TOTAL_TRIP_LENGTH_MODE_REPLACED_MODE_SQL,
    "ntrips_mode_total": NTRIPS_MODE_TOTAL_SQL, "average_miles_replaced_mode": AVERAGE_MILES_REPLACED_MODE_SQL,
    "ntrips_mode_per_day": NTRIPS_MODE_PER_DAY_SQL, "ntrips_mode_per_weekday": NTRIPS_MODE_PER_WEEKDAY_SQL})

REFRESH_MODE_SPECIFIC_TIMESERIES_SQL = _manifest({
    "ts_mode_share": TS_MODE_SHARE_SQL, "ts_mode_miles": TS_MODE_MILES_SQL,
    "ts_mode_miles_user": TS_MODE_MILES_USER_SQL, "ts_mode_miles_proportion": TS_MODE_MILES_PROPORTION_SQL,
    "ts_mode_trips_proportion": TS_MODE_TRIPS_PROPORTION_SQL,
    "ts_mode_trip_individual_variation": TS_MODE_TRIP_INDIVIDUAL_VARIATION_SQL,
    "ts_mode_mile_individual_variation": TS_MODE_MILE_INDIVIDUAL_VARIATION_SQL})

REFRESH_SURVEY_METRICS_SQL = _manifest({
    "ntrips_total_survey": NTRIPS_TOTAL_SURVEY_SQL, "ntrips_under80_survey": NTRIPS_UNDER80_SURVEY_SQL,
    "total_trip_length_land_survey": TOTAL_TRIP_LENGTH_LAND_SURVEY_SQL})

REFRESH_ENERGY_IMPACT_SQL = f"""
WITH m AS ({_manifest({"sketch_energy_impact_mode": SKETCH_ENERGY_IMPACT_MODE_SQL,
                       "sketch_co2impact_mode": SKETCH_CO2IMPACT_MODE_SQL})}),
u AS ({_VIEWS}{_FOOTPRINTS}
  SELECT period, count(*) FILTER (WHERE actual_kwh IS NULL OR replaced_kwh IS NULL) AS unmatched_trips
  FROM fpi, {_PERIODS} GROUP BY period)
SELECT m.metric, m.period, m.rows, coalesce(u.unmatched_trips, 0) AS unmatched_trips
FROM m LEFT JOIN u USING (period)"""

PROGRAM_PARTICIPATION_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS part, count(*) AS rows FROM ({sql})" for name, sql in {
        "labeling_rate_by_program": LABELING_RATE_BY_PROGRAM_SQL,
        "labeling_rate_by_user": LABELING_RATE_BY_USER_SQL,
        "labeling_rate_spread": LABELING_RATE_SPREAD_SQL,
        "label_availability": LABEL_AVAILABILITY_SQL,
        "os_versions": OS_VERSIONS_SQL,
        "entry_survey_users": ENTRY_SURVEY_USERS_SQL,
        "activity_span": ACTIVITY_SPAN_SQL}.items()]
    # the sample holds 50 trips, or every participant trip when there are fewer
    + ["SELECT 'sample_trips', least(50, count(*)) FROM (WITH " + _PTRIPS + "\nSELECT * FROM ptrips)"])


# People who travel.

def _box(counts: str) -> str:
    """Box-plot statistics of n per program and period of the relation ``counts``."""
    return f""",
quart AS (SELECT program, period, count(*) AS users, sum(n)::BIGINT AS trips, quantile_cont(n, 0.25) AS q1,
                 quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3 FROM {counts} GROUP BY ALL),
whisk AS (SELECT program, period, min(n) FILTER (WHERE n >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
                 max(n) FILTER (WHERE n <= q3 + 1.5 * (q3 - q1)) AS whisker_high
          FROM {counts} JOIN quart USING (program, period) GROUP BY ALL)
SELECT program, period, users, trips, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM {counts} c WHERE c.program = quart.program AND c.period = quart.period
        AND (n < whisker_low OR n > whisker_high)) AS outliers
FROM quart JOIN whisk USING (program, period)"""


TRIPS_PER_USER_DISTRIBUTION_SQL = "WITH " + _PTRIPS + f""",
counts AS (SELECT program, period, user_id, count(*) AS n FROM ptrips, {_PERIODS} GROUP BY ALL)""" + _box("counts")

PARTICIPANT_RETENTION_SQL = "WITH " + _PTRIPS + """,
um AS (SELECT DISTINCT program, user_id, make_date(year, month, 1) AS m FROM ptrips),
st AS (SELECT program, user_id, min(m) AS s FROM um GROUP BY ALL),
grid AS (SELECT program, s, count(*) AS starters,
                unnest(generate_series(s, (SELECT max(m) FROM um), INTERVAL 1 MONTH))::DATE AS g FROM st GROUP BY program, s),
act AS (SELECT program, s, m AS g, count(*) AS active FROM um JOIN st USING (program, user_id) GROUP BY ALL)
SELECT program, strftime(s, '%Y-%m') AS start_month, date_diff('month', s, g)::INT AS months_since, starters,
       coalesce(active, 0) AS active, 100.0::DOUBLE * coalesce(active, 0) / starters AS pct_active
FROM grid LEFT JOIN act USING (program, s, g)"""

LABELING_DELAY_SQL = "WITH " + _PTRIPS + f""",
d AS (SELECT program, trip_id, year, month, (min(m.write_ts) - any_value(p.end_ts)) / 3600 AS h
      FROM ptrips p JOIN manual_inputs m USING (user_id, start_ts) GROUP BY ALL)
SELECT program, period, count(*) AS trips, quantile_cont(h, 0.5) AS median_h, quantile_cont(h, 0.9) AS p90_h,
       100.0::DOUBLE * count(*) FILTER (WHERE h <= 24) / count(*) AS pct_within_day
FROM d, {_PERIODS} GROUP BY ALL"""

SILENT_PARTICIPANTS_SQL = "WITH " + _PTRIPS + """
SELECT p.user_id, split_part(p.token, '_', 1) AS program, e.ts AS last_entry_ts, t.ts AS last_trip_end_ts,
       ((SELECT max(metadata.write_ts) FROM device_entries) - e.ts) / 86400 AS silent_days,
       curr_platform AS platform, client_os_version AS os_version
FROM participants p
LEFT JOIN (SELECT user_id, max(metadata.write_ts) AS ts FROM device_entries GROUP BY ALL) e USING (user_id)
LEFT JOIN (SELECT user_id, max(end_ts) AS ts FROM ptrips GROUP BY ALL) t USING (user_id)
LEFT JOIN profiles USING (user_id)
WHERE NOT contains(p.token, '_test_')"""

# Modes compared.

REPLACED_MODE_TRANSITIONS_SQL = _VIEWS + f""",
pairs AS (SELECT period, replaced_mode_w_other AS replaced_mode, mode_confirm_w_other AS mode, count(distance) AS trips,
                 count(DISTINCT user_id) FILTER (WHERE distance IS NOT NULL) AS users, coalesce(sum(miles), 0) AS miles
          FROM labeled, {_PERIODS} GROUP BY ALL)
SELECT *, 100.0::DOUBLE * trips / nullif(sum(trips) OVER (PARTITION BY period, mode), 0) AS pct_of_mode FROM pairs"""

SENSED_BY_REPORTED_MODE_SQL = _VIEWS + """,
pairs AS (SELECT l.base_mode, s.primary_mode, count(*) AS trips, coalesce(sum(s.miles), 0) AS miles
          FROM labeled l JOIN sensed s USING (trip_id) WHERE l.mode_confirm IS NOT NULL GROUP BY ALL)
SELECT *, 100.0::DOUBLE * trips / sum(trips) OVER (PARTITION BY base_mode) AS pct_of_base FROM pairs"""

PREDICTION_THRESHOLDS_SQL = "WITH " + _PTRIPS + """,
best AS (SELECT user_input, list_filter(inferred_labels, lambda x: x.p = top)[1] AS b
         FROM (SELECT *, list_max(list_transform(inferred_labels, lambda x: x.p)) AS top FROM ptrips
               WHERE len(inferred_labels) > 0)),
grid AS (SELECT t::INT AS threshold_pct, label_key FROM range(0, 100, 10) r(t),
         (VALUES ('mode_confirm'), ('purpose_confirm'), ('replaced_mode')) k(label_key)),
counted AS (SELECT threshold_pct, label_key, b.labels[label_key] AS guess, user_input[label_key] AS own,
                   coalesce(cardinality(user_input), 0) = 0 AS unlabeled
            FROM grid, best WHERE b.p > threshold_pct / 100 AND b.labels[label_key] <> 'uncertain')
SELECT threshold_pct, label_key, count(own) AS compared, count(*) FILTER (WHERE guess = own) AS agreeing,
       100.0::DOUBLE * count(*) FILTER (WHERE guess = own) / nullif(count(own), 0) AS pct_agreeing,
       count(*) FILTER (WHERE unlabeled) AS filled
FROM grid LEFT JOIN counted USING (threshold_pct, label_key) GROUP BY ALL"""

# Labels as they stood on 2024-10-01 (UTC); the changes as one text per trip.
RESTORE_LABELS_AS_OF_SQL = """WITH t AS (
  SELECT * FROM trips WHERE write_ts <= 1727740800 QUALIFY row_number() OVER (PARTITION BY trip_id) = 1),
keys AS (SELECT * FROM (VALUES ('mode_confirm'), ('purpose_confirm'), ('replaced_mode')) k(k)),
e AS (SELECT user_id, start_ts, replace(key, 'manual/', '') AS k, count(*) AS edits,
             arg_max(label, (write_ts, input_id)) FILTER (WHERE write_ts <= 1727740800) AS label
      FROM manual_inputs GROUP BY ALL)
SELECT trip_id, k AS key, CASE WHEN edits > 0 THEN label ELSE user_input[k] END AS label,
       user_input[k] IS DISTINCT FROM CASE WHEN edits > 0 THEN label ELSE user_input[k] END AS changed
FROM t CROSS JOIN keys LEFT JOIN e USING (user_id, start_ts, k)"""

# What the last runs changed, and labels that were missed.

REFRESH_CHANGED_MONTHS_SQL = "WITH " + _PTRIPS + f""",
t AS (SELECT *, write_ts > 1733011200 AS is_new FROM ptrips),
touched AS (SELECT * FROM t WHERE is_new OR EXISTS (
  SELECT 1 FROM manual_inputs m WHERE m.user_id = t.user_id AND m.start_ts = t.start_ts AND m.write_ts > 1733011200))
SELECT period, count(*) FILTER (WHERE is_new) AS new_trips, count(*) FILTER (WHERE NOT is_new) AS relabeled_trips
FROM touched, {_PERIODS} GROUP BY ALL"""

RECOVER_MISSED_LABELS_SQL = """WITH t AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1),
e AS (SELECT * FROM manual_inputs m WHERE key IN ('manual/mode_confirm', 'manual/purpose_confirm', 'manual/replaced_mode')
      AND NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = m.user_id AND t.start_ts = m.start_ts)
      QUALIFY row_number() OVER (PARTITION BY input_id) = 1),
inside AS (SELECT e.*, arg_max(trip_id, (t.start_ts, trip_id)) AS trip_id
           FROM e JOIN t ON t.user_id = e.user_id AND t.start_ts < e.start_ts AND e.start_ts < t.end_ts GROUP BY ALL),
last AS (SELECT trip_id, replace(key, 'manual/', '') AS k, arg_max(label, (write_ts, input_id)) AS label FROM inside GROUP BY ALL),
gained AS (SELECT trip_id, map_from_entries(list((k, label) ORDER BY k)) AS added
           FROM last JOIN t USING (trip_id) WHERE user_input[k] IS NULL GROUP BY trip_id)
SELECT trip_id, user_id, added, map_concat(coalesce(user_input, MAP {}), added) AS user_input FROM gained JOIN t USING (trip_id)"""

# Users by week, month and year, by labeling rate, and around their first trip with the studied mode.

REFRESH_ACTIVE_USERS_SQL = _VIEWS + """,
days AS (SELECT DISTINCT view, user_id, d FROM (
  SELECT 'labeled' AS view, user_id, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM labeled
  UNION ALL SELECT 'inferred', user_id, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) FROM inferred
  UNION ALL SELECT 'sensed', user_id, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) FROM sensed) WHERE d IS NOT NULL),
spans AS (SELECT DISTINCT view, span, user_id, date_trunc(span, d)::DATE AS start_date
          FROM days, (VALUES ('week'), ('month'), ('year')) s(span))
SELECT a.view, a.span, a.start_date, count(*) AS users, count(b.user_id) AS returning
FROM spans a LEFT JOIN spans b ON b.view = a.view AND b.span = a.span AND b.user_id = a.user_id
  AND b.start_date = (a.start_date - CASE a.span WHEN 'week' THEN INTERVAL 7 DAY WHEN 'month' THEN INTERVAL 1 MONTH
                                     ELSE INTERVAL 1 YEAR END)::DATE
GROUP BY ALL"""

USERS_BY_LABELING_RATE_SQL = _BY_USER + """
SELECT row_number() OVER (ORDER BY label_pct, user_id) AS position, user_id, program, total_trips, label_pct
FROM rates WHERE label_pct IS NOT NULL"""

MERGED_DIAGNOSTICS_SQL = f"""SELECT period, counter, value FROM ({VIEW_DIAGNOSTICS_SQL})
WHERE counter NOT IN ('inferred_trips_before_threshold', 'inferred_users_before_threshold', 'studied_mode_trips')
UNION ALL
SELECT r.period, 'trips', coalesce(n, 0) FROM ({REPORT_MONTHS_SQL}) r
LEFT JOIN (WITH {_PTRIPS} SELECT period, count(*) AS n FROM ptrips, {_PERIODS} GROUP BY ALL) USING (period)"""

TRAVEL_AFTER_ADOPTION_SQL = _VIEWS + """,
since AS (SELECT user_id, min(year * 12 + month) AS m FROM labeled WHERE mode_confirm = 'e-bike' GROUP BY ALL),
rows AS (SELECT program, (year * 12 + month - m)::INT AS months_since, mode_confirm_w_other AS mode, user_id, miles
         FROM labeled JOIN since USING (user_id)),
users AS (SELECT program, months_since, count(DISTINCT user_id) AS users, count(*) AS n FROM rows GROUP BY ALL)
SELECT program, months_since, mode, users, count(*) AS trips, coalesce(sum(miles), 0) AS miles, 100.0::DOUBLE * count(*) / n AS pct_trips
FROM rows JOIN users USING (program, months_since) GROUP BY program, months_since, mode, users, n"""

UNLISTED_LABELS_SQL = _VIEWS + """,
used AS (UNPIVOT (SELECT user_id, mode_confirm AS MODE, purpose_confirm AS PURPOSE, replaced_mode AS REPLACED_MODE FROM labeled)
         ON MODE, PURPOSE, REPLACED_MODE INTO NAME kind VALUE label),
plain AS (SELECT kind, ordinal, value, unnest([value, display]) AS text FROM label_options),
same AS (SELECT kind, trim(replace(replace(lower(text), '_', ' '), '-', ' '), ' ') AS text, arg_min(value, (ordinal, value)) AS value
         FROM plain GROUP BY ALL)
SELECT u.kind, label, count(*) AS trips, count(DISTINCT user_id) AS users, any_value(s.value) AS suggestion
FROM used u LEFT JOIN same s ON s.kind = u.kind AND s.text = trim(replace(replace(lower(label), '_', ' '), '-', ' '), ' ')
WHERE NOT EXISTS (SELECT 1 FROM label_options o WHERE o.kind = u.kind AND o.value = label) GROUP BY u.kind, label"""

OVERLAPPING_TRIPS_SQL = "WITH " + _PTRIPS + """,
t AS (SELECT user_id, start_ts, end_ts, coalesce(distance, 0) * 0.00062 AS miles, trip_id FROM ptrips WHERE end_ts > start_ts),
b AS (SELECT *, coalesce(start_ts >= max(end_ts) OVER (PARTITION BY user_id ORDER BY start_ts, trip_id
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM t),
s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY start_ts, trip_id) AS stretch FROM b)
SELECT user_id, min(start_ts) AS first_start_ts, max(end_ts) AS last_end_ts, count(*) AS trips, sum(end_ts - start_ts) AS travel_s,
       sum(miles) AS miles
FROM s GROUP BY user_id, stretch HAVING count(*) > 1"""

ERASE_PARTICIPANTS_SQL = "WITH " + _ENTRY_USERS + """,
stored AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, user_id FROM {'esu' if t == 'entry_survey' else t}" for t in (
        "participants", "profiles", "trips", "manual_inputs", "processing_state", "device_entries", "entry_survey")) + """),
erased AS (SELECT DISTINCT user_id FROM participants WHERE contains(token, '_test_'))
SELECT e.user_id, n.source_table, count(s.user_id) AS removed
FROM erased e CROSS JOIN (SELECT DISTINCT source_table FROM stored) n
LEFT JOIN stored s ON s.user_id = e.user_id AND s.source_table = n.source_table
GROUP BY ALL"""
