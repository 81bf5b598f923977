"""DuckDB SQL stating what the station-panel jobs return, over the raw tables as views."""

from airshed.columns import ALL_MEASURES, MEASURES

# Daily means of every measure per site, NaN read as missing.
DAILY_CTE = (
    "daily AS (SELECT site, CAST(ts AS DATE) AS date, count(*) AS n_readings, "
    + ", ".join(f"avg((CASE WHEN isnan({m}) THEN NULL ELSE {m} END)) AS {m}" for m in ALL_MEASURES)
    + " FROM readings GROUP BY site, CAST(ts AS DATE))"
)

# The 16 daily measures with gaps filled by the site's median.
SITE_FILLED_CTE = (
    "site_med AS (SELECT site, " + ", ".join(f"median({m}) AS {m}" for m in MEASURES)
    + " FROM daily GROUP BY site), "
    "site_filled AS (SELECT d.site, d.date, "
    + ", ".join(f"coalesce(d.{m}, s.{m}) AS {m}" for m in MEASURES)
    + " FROM daily d JOIN site_med s USING (site))"
)

# Monthly means of the site-filled panel.
MONTHLY_CTE = (
    "monthly AS (SELECT site, month(date) AS month, count(*) AS n_days, "
    + ", ".join(f"avg({m}) AS {m}" for m in MEASURES)
    + " FROM site_filled GROUP BY site, month(date))"
)

LAG_CTE = """
lagged AS (
  SELECT site, date, pm25, lag(pm25) OVER (PARTITION BY site ORDER BY date) AS lag1 FROM daily
),
lag_filled AS (
  SELECT site, date, pm25, coalesce(lag1, median(lag1) OVER (PARTITION BY site)) AS pm25_lag1 FROM lagged
)
"""


def _aqi(c: str) -> str:
    return (f"CASE WHEN {c} <= 30 THEN {c} * 50.0 / 30.0 WHEN {c} <= 60 THEN 50 + ({c} - 30) * 50.0 / 30.0 "
            f"WHEN {c} <= 90 THEN 100 + ({c} - 60) * 100.0 / 30.0 WHEN {c} <= 120 THEN 200 + ({c} - 90) * 100.0 / 30.0 "
            f"WHEN {c} <= 250 THEN 300 + ({c} - 120) * 100.0 / 130.0 WHEN {c} IS NOT NULL THEN 400 + ({c} - 250) * 100.0 / 130.0 END")


def _band(c: str, bounds: list[int], labels: list[str]) -> str:
    parts = " ".join(f"WHEN {c} <= {b} THEN '{label}'" for b, label in zip(bounds, labels))
    return f"CASE {parts} WHEN {c} IS NOT NULL THEN '{labels[-1]}' END"


_CATS = ["Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe"]
_AQI_COLORS = ["green", "yellow", "orange", "red", "purple", "darkred"]
_PM_COLORS = ["green", "lightgreen", "orange", "red", "purple", "darkred"]
_AQI_B = [50, 100, 200, 300, 400]
_PM_B = [30, 60, 90, 120, 250]

DAILY_SITE_MEANS_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily"

SITE_MEDIAN_IMPUTE_SQL = f"WITH {DAILY_CTE}, {SITE_FILLED_CTE} SELECT * FROM site_filled"

GLOBAL_MEDIAN_IMPUTE_SQL = (
    f"WITH {DAILY_CTE}, {SITE_FILLED_CTE}, "
    "gmed AS (SELECT " + ", ".join(f"median({m}) AS {m}" for m in MEASURES) + " FROM site_filled) "
    "SELECT site, date, " + ", ".join(f"coalesce(f.{m}, g.{m}) AS {m}" for m in MEASURES)
    + " FROM site_filled f, gmed g"
)

SITE_LABEL_CODES_SQL = """
SELECT site, CAST(row_number() OVER (ORDER BY site) - 1 AS INTEGER) AS city_id
FROM (SELECT DISTINCT site FROM readings)
"""

PM25_LAG_FEATURE_SQL = f"WITH {DAILY_CTE}, {LAG_CTE} SELECT site, date, pm25, pm25_lag1 FROM lag_filled"

MONTHLY_SITE_MEANS_SQL = f"WITH {DAILY_CTE}, {SITE_FILLED_CTE}, {MONTHLY_CTE} SELECT * FROM monthly"

READINGS_NULL_PROFILE_SQL = (
    "UNPIVOT (SELECT "
    + ", ".join(
        [f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in ["site", "monitor_id", "ts"]]
        + [f"count(*) FILTER (WHERE {m} IS NULL OR isnan({m})) AS {m}" for m in ALL_MEASURES]
        + ["count(*) FILTER (WHERE received_at IS NULL) AS received_at"])
    + " FROM readings) ON COLUMNS(*) INTO NAME column_name VALUE missing"
)

DESCRIBE_DAILY_MEASURES_SQL = (
    f"WITH {DAILY_CTE}, long AS (UNPIVOT (SELECT {', '.join(MEASURES)} FROM daily) "
    "ON COLUMNS(*) INTO NAME measure VALUE value), "
    "names(measure) AS (VALUES " + ", ".join(f"('{m}')" for m in MEASURES) + ") "
    "SELECT n.measure, count(l.value) AS n, avg(l.value) AS mean, stddev_samp(l.value) AS sd, "
    "min(l.value) AS min, quantile_cont(l.value, 0.25) AS q25, quantile_cont(l.value, 0.5) AS q50, "
    "quantile_cont(l.value, 0.75) AS q75, max(l.value) AS max "
    "FROM names n LEFT JOIN long l USING (measure) GROUP BY n.measure"
)

DAILY_OBSERVED_AQI_SQL = (
    f"WITH {DAILY_CTE}, a AS (SELECT site, date, pm25, {_aqi('pm25')} AS aqi FROM daily) "
    f"SELECT site, date, pm25, aqi, {_band('aqi', _AQI_B, _CATS)} AS aqi_category, "
    f"{_band('aqi', _AQI_B, _AQI_COLORS)} AS aqi_color, {_band('pm25', _PM_B, _CATS)} AS pm25_category, "
    f"{_band('pm25', _PM_B, _PM_COLORS)} AS pm25_color FROM a"
)

OBSERVED_MONTHLY_AQI_SQL = (
    f"WITH {DAILY_CTE}, {SITE_FILLED_CTE}, {MONTHLY_CTE}, "
    f"a AS (SELECT site, month, pm25, {_aqi('pm25')} AS aqi FROM monthly) "
    f"SELECT a.site, a.month, a.pm25, a.aqi, {_band('a.aqi', _AQI_B, _CATS)} AS aqi_category, s.lat, s.lon "
    "FROM a LEFT JOIN sites s USING (site)"
)

OBSERVED_AQI_CATEGORY_COUNTS_SQL = (
    f"WITH {DAILY_CTE}, {SITE_FILLED_CTE}, {MONTHLY_CTE} "
    f"SELECT {_band('pm25', _PM_B, _CATS)} AS category, count(*) AS site_months "
    "FROM monthly WHERE pm25 IS NOT NULL GROUP BY 1"
)

PM25_HEAT_POINTS_SQL = (
    f"WITH {DAILY_CTE} SELECT d.site, s.lat, s.lon, avg(d.pm25) AS weight "
    "FROM daily d JOIN sites s USING (site) WHERE d.pm25 IS NOT NULL GROUP BY d.site, s.lat, s.lon"
)

PERSISTENCE_SCATTER_SQL = (
    f"WITH {DAILY_CTE}, {LAG_CTE}, p AS (SELECT * FROM lag_filled WHERE pm25 IS NOT NULL AND pm25_lag1 IS NOT NULL) "
    "SELECT site, date, pm25 AS actual, pm25_lag1 AS pred, pm25_lag1 - pm25 AS error, pm25 - pm25_lag1 AS residual, "
    "(SELECT min(pm25) FROM p) AS line_lo, (SELECT max(pm25) FROM p) AS line_hi FROM p"
)

LAG_PERSISTENCE_METRICS_SQL = (
    f"WITH {DAILY_CTE}, {LAG_CTE}, p AS (SELECT pm25 AS y, pm25_lag1 - pm25 AS e FROM lag_filled "
    "WHERE pm25 IS NOT NULL AND pm25_lag1 IS NOT NULL) "
    "SELECT count(*) AS n, 1 - sum(e * e) / nullif(regr_syy(y, y), 0) AS r2, avg(abs(e)) AS mae, "
    "sqrt(avg(e * e)) AS rmse FROM p"
)

DAILY_PM25_HISTOGRAM_SQL = (
    f"WITH {DAILY_CTE}, v AS (SELECT pm25 FROM daily WHERE pm25 IS NOT NULL), "
    "r AS (SELECT CASE WHEN min(pm25) = max(pm25) THEN min(pm25) - 0.5 ELSE min(pm25) END AS lo, "
    "CASE WHEN min(pm25) = max(pm25) THEN max(pm25) + 0.5 ELSE max(pm25) END AS hi FROM v), "
    "w AS (SELECT lo, hi, (hi - lo) / 30 AS width FROM r), "
    "b AS (SELECT least(greatest(CAST(floor((pm25 - lo) / width) AS INTEGER) + 1, 1), 30) AS bin FROM v, w), "
    "bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) "
    "SELECT bins.bin, w.lo + (bins.bin - 1) * w.width AS bin_lo, "
    "CASE WHEN bins.bin = 30 THEN w.hi ELSE w.lo + bins.bin * w.width END AS bin_hi, count(b.bin) AS n "
    "FROM bins CROSS JOIN w LEFT JOIN b ON b.bin = bins.bin GROUP BY bins.bin, w.lo, w.hi, w.width"
)

SITE_MONTH_COVERAGE_SQL = """
SELECT site, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_readings,
       count(DISTINCT CAST(ts AS DATE)) AS n_days,
       count(DISTINCT CASE WHEN pm25 IS NOT NULL AND NOT isnan(pm25) THEN CAST(ts AS DATE) END) AS n_pm25_days,
       count(DISTINCT monitor_id) AS n_monitors
FROM readings GROUP BY site, month(ts)
"""

MONTHLY_READING_MEANS_SQL = (
    "SELECT site, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_readings, "
    + ", ".join(f"avg(CASE WHEN NOT isnan({m}) THEN {m} END) AS {m}" for m in MEASURES)
    + " FROM readings GROUP BY site, month(ts)"
)

# A poor day starts an episode unless the day before it was poor too.
POOR_AIR_EPISODES_SQL = (
    f"WITH {DAILY_CTE}, poor AS (SELECT site, date, pm25 FROM daily WHERE pm25 > 90), "
    "marked AS (SELECT p.*, CASE WHEN b.date IS NULL THEN 1 ELSE 0 END AS first "
    "FROM poor p LEFT JOIN poor b ON b.site = p.site AND b.date = p.date - 1), "
    "numbered AS (SELECT *, sum(first) OVER (PARTITION BY site ORDER BY date) AS episode FROM marked), "
    "e AS (SELECT site, min(date) AS start_date, max(date) AS end_date, count(*) AS days, avg(pm25) AS mean_pm25, "
    "max(pm25) AS peak_pm25 FROM numbered GROUP BY site, episode) "
    f"SELECT *, least({_aqi('peak_pm25')}, 500) AS peak_aqi FROM e"
)
