"""DuckDB SQL stating what the daily feature jobs return, over the raw tables as views."""

from airshed.columns import DAILY_FEATURE_TABLE, DAILY_FEATURES, WEATHER_VARIABLES
from airshed.plans.stations_sql import DAILY_CTE, SITE_FILLED_CTE

# Each site's nearest lattice node per axis, ties to the larger coordinate.
NODES_CTE = """
lats AS (SELECT DISTINCT latitude AS a FROM reanalysis),
lons AS (SELECT DISTINCT longitude AS a FROM reanalysis),
nodes AS (
  SELECT s.site, s.lat, s.lon,
         (SELECT arg_min(a, (abs(a - s.lat), -a)) FROM lats) AS node_lat,
         (SELECT arg_min(a, (abs(a - s.lon), -a)) FROM lons) AS node_lon
  FROM sites s
)
"""

WEATHER_CTE = (
    "weather AS (SELECT n.site, CAST(r.valid_time AS DATE) AS date, "
    + ", ".join(f"avg(CASE WHEN isnan(r.{v}) THEN NULL ELSE r.{v} END) AS {v}" for v in WEATHER_VARIABLES)
    + " FROM nodes n JOIN reanalysis r ON r.latitude = n.node_lat AND r.longitude = n.node_lon "
    "GROUP BY n.site, CAST(r.valid_time AS DATE))"
)

FIRES_CTE = "fires AS (SELECT acq_date AS date, count(*) AS fire_count FROM fire_detections GROUP BY acq_date)"

FEATURES_CTE = (
    f"{DAILY_CTE}, {SITE_FILLED_CTE}, {NODES_CTE}, {WEATHER_CTE}, {FIRES_CTE}, "
    "codes AS (SELECT site, CAST(row_number() OVER (ORDER BY site) - 1 AS INTEGER) AS city_id "
    "FROM (SELECT DISTINCT site FROM readings)), "
    "joined AS (SELECT f.*, CAST(month(f.date) AS INTEGER) AS month, CAST(dayofyear(f.date) AS INTEGER) AS dayofyear, "
    "c.city_id, " + ", ".join(f"w.{v}" for v in WEATHER_VARIABLES) + ", coalesce(x.fire_count, 0) AS fire_count, "
    "lag(f.pm25) OVER (PARTITION BY f.site ORDER BY f.date) AS lag1 "
    "FROM site_filled f LEFT JOIN codes c USING (site) LEFT JOIN weather w ON w.site = f.site AND w.date = f.date "
    "LEFT JOIN fires x ON x.date = f.date), "
    "features AS (SELECT *, coalesce(lag1, median(lag1) OVER (PARTITION BY site)) AS pm25_lag1 FROM joined)"
)

NEAREST_WEATHER_NODE_SQL = f"WITH {NODES_CTE} SELECT site, lat, lon, node_lat, node_lon FROM nodes"

DAILY_WEATHER_AT_SITES_SQL = f"WITH {NODES_CTE}, {WEATHER_CTE} SELECT * FROM weather"

ATTACH_DAILY_FIRE_COUNTS_SQL = (
    f"WITH {DAILY_CTE}, {FIRES_CTE} SELECT d.site, d.date, coalesce(f.fire_count, 0) AS fire_count "
    "FROM daily d LEFT JOIN fires f USING (date)"
)

DAILY_SITE_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT {', '.join(DAILY_FEATURE_TABLE)} FROM features"

EXPORT_DAILY_FEATURES_CSV_SQL = DAILY_SITE_FEATURES_SQL

COMPLETE_CASE_MATRIX_SQL = (
    f"WITH {FEATURES_CTE} SELECT site, date, pm25, {', '.join(DAILY_FEATURES)} FROM features WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in ["pm25"] + DAILY_FEATURES)
)

INGEST_WEATHER_GRID_SQL = (
    "SELECT valid_time, latitude, longitude, "
    + ", ".join(f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {v}" for v in WEATHER_VARIABLES)
    + ", CAST(valid_time AS DATE) AS date FROM reanalysis"
)
