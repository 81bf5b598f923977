"""DuckDB SQL stating what the satellite and monthly-table jobs return, over the raw tables."""

from airshed.columns import MEASURES, MONTHLY_FEATURES, SATELLITE_COLUMNS
from airshed.plans.fires_sql import SAMPLES_CTE
from airshed.plans.stations_sql import DAILY_CTE, SITE_FILLED_CTE

_VARS = [("HCHO", "sat_hcho"), ("NO2", "sat_no2"), ("SO2", "sat_so2"), ("CO", "sat_co")]

PANEL_CTE = SAMPLES_CTE + """,
panel AS (
  SELECT site, month, """ + ", ".join(
    f"max(value) FILTER (WHERE variable = '{v}') AS {c}" for v, c in _VARS) + """
  FROM samples GROUP BY site, month
  HAVING """ + " AND ".join(f"count(*) FILTER (WHERE variable = '{v}') > 0" for v, _ in _VARS) + """
)"""

_ALL = MEASURES + SATELLITE_COLUMNS

MONTHLY_CTE = (
    PANEL_CTE + f", {DAILY_CTE}, {SITE_FILLED_CTE}, "
    "gmed AS (SELECT " + ", ".join(f"median({m}) AS {m}" for m in MEASURES) + " FROM site_filled), "
    "filled AS (SELECT f.site, f.date, " + ", ".join(f"coalesce(f.{m}, g.{m}) AS {m}" for m in MEASURES)
    + " FROM site_filled f, gmed g), "
    "monthly AS (SELECT site, month(date) AS month, " + ", ".join(f"avg({m}) AS {m}" for m in MEASURES)
    + " FROM filled GROUP BY site, month(date)), "
    "joined AS (SELECT m.*, " + ", ".join(f"p.{c}" for c in SATELLITE_COLUMNS)
    + " FROM monthly m JOIN panel p USING (site, month)), "
    "jmed AS (SELECT " + ", ".join(f"median({c}) AS {c}" for c in _ALL) + " FROM joined), "
    "training AS (SELECT j.site, j.month, " + ", ".join(f"coalesce(j.{c}, q.{c}) AS {c}" for c in _ALL)
    + " FROM joined j, jmed q)"
)

SATELLITE_SITE_PANEL_SQL = "WITH " + PANEL_CTE + " SELECT * FROM panel"

MONTHLY_TRAINING_TABLE_SQL = "WITH " + MONTHLY_CTE + " SELECT * FROM training"

MONTHLY_CORRELATION_MATRIX_SQL = (
    "WITH " + MONTHLY_CTE + ", "
    "numbered AS (SELECT row_number() OVER () AS rid, * FROM training), "
    "long AS (UNPIVOT (SELECT rid, " + ", ".join(_ALL) + " FROM numbered) ON " + ", ".join(_ALL)
    + " INTO NAME name VALUE value), "
    "names(name) AS (VALUES " + ", ".join(f"('{c}')" for c in _ALL) + "), "
    "pairs AS (SELECT a.name AS x, b.name AS y FROM names a CROSS JOIN names b), "
    "stats AS (SELECT l1.name AS x, l2.name AS y, regr_count(l2.value, l1.value) AS n_pairs, "
    "regr_sxx(l2.value, l1.value) AS sxx, regr_syy(l2.value, l1.value) AS syy, regr_sxy(l2.value, l1.value) AS sxy "
    "FROM long l1 JOIN long l2 ON l1.rid = l2.rid GROUP BY 1, 2) "
    "SELECT p.x, p.y, coalesce(s.n_pairs, 0) AS n_pairs, "
    "CASE WHEN s.sxx > 0 AND s.syy > 0 THEN CASE WHEN p.x = p.y THEN 1.0 ELSE s.sxy / sqrt(s.sxx * s.syy) END END AS r "
    "FROM pairs p LEFT JOIN stats s USING (x, y)"
)

STANDARDIZE_FEATURES_SQL = (
    "WITH " + MONTHLY_CTE + ", "
    "feats(feature, position) AS (VALUES " + ", ".join(f"('{f}', {i})" for i, f in enumerate(MONTHLY_FEATURES))
    + "), long AS (UNPIVOT (SELECT " + ", ".join(MONTHLY_FEATURES) + " FROM training) ON "
    + ", ".join(MONTHLY_FEATURES) + " INTO NAME feature VALUE value), "
    "agg AS (SELECT feature, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS sd FROM long GROUP BY feature) "
    "SELECT f.feature, CAST(f.position AS INTEGER) AS position, coalesce(a.n, 0) AS n, a.mean, "
    "CASE WHEN a.n > 0 THEN CASE WHEN a.sd = 0 THEN 1.0 ELSE a.sd END END AS scale "
    "FROM feats f LEFT JOIN agg a USING (feature)"
)

SCENARIO_FEATURE_ROWS_SQL = (
    "SELECT scenario_id, site, month, [" + ", ".join(f"coalesce(CAST({f} AS DOUBLE), 0.0)" for f in MONTHLY_FEATURES)
    + "] AS features, CAST(" + " + ".join(f"(CASE WHEN {f} IS NOT NULL THEN 1 ELSE 0 END)" for f in MONTHLY_FEATURES)
    + " AS INTEGER) AS n_given FROM scenarios"
)

ATTACH_COORDINATES_SQL = """
SELECT c.scenario_id, c.site, c.month, s.lat, s.lon FROM scenarios c LEFT JOIN sites s USING (site)
"""

PARSE_GEO_POINTS_SQL = """
WITH parsed AS (
  SELECT system_index, no2_column, month,
         CASE WHEN json_valid(geo) THEN TRY_CAST(json_extract(geo, '$.coordinates') AS DOUBLE[]) END AS coords
  FROM no2_points
)
SELECT system_index,
       CASE WHEN len(coords) >= 2 AND coords[1] IS NOT NULL AND coords[2] IS NOT NULL THEN coords[1] END AS lon,
       CASE WHEN len(coords) >= 2 AND coords[1] IS NOT NULL AND coords[2] IS NOT NULL THEN coords[2] END AS lat,
       no2_column, month
FROM parsed
"""
