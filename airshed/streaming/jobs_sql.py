"""DuckDB SQL stating the final tables of the streaming jobs, over the raw tables as views."""

from airshed.plans.ingest_sql import UPSERT_STATION_READINGS_SQL

STREAM_READINGS_UPSERT_SQL = UPSERT_STATION_READINGS_SQL

STREAM_DAILY_FIRE_COUNTS_SQL = """
SELECT acq_date, count(*) AS fires FROM (SELECT DISTINCT * FROM fire_detections) GROUP BY acq_date
"""


def _mean(m: str) -> str:
    return f"avg(CASE WHEN isnan({m}) THEN NULL ELSE {m} END) AS {m}_mean"


STREAM_DAILY_SITE_MEANS_SQL = (
    "WITH kept AS (SELECT DISTINCT * FROM readings "
    "WHERE received_at < CAST(CAST(ts AS DATE) + INTERVAL 3 DAY AS TIMESTAMP)) "
    "SELECT site, CAST(ts AS DATE) AS date, count(*) AS n_readings, "
    + ", ".join(_mean(m) for m in ("pm25", "pm10", "no2", "co"))
    + " FROM kept GROUP BY site, CAST(ts AS DATE)"
)

STREAM_ROLLING_AQI_SQL = """
WITH kept AS (
  SELECT DISTINCT * FROM readings WHERE received_at < ts + INTERVAL 48 HOUR AND pm25 IS NOT NULL AND NOT isnan(pm25)
),
spread AS (
  SELECT site, pm25, unnest(generate_series(date_trunc('hour', ts) + INTERVAL 1 HOUR,
                                            date_trunc('hour', ts) + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS window_end
  FROM kept
),
means AS (SELECT site, window_end, count(*) AS n_readings, avg(pm25) AS pm25_24h FROM spread GROUP BY site, window_end),
scored AS (
  SELECT *, least(500, CASE WHEN pm25_24h <= 30 THEN pm25_24h * 50 / 30
    WHEN pm25_24h <= 60 THEN 50 + (pm25_24h - 30) * 50 / 30 WHEN pm25_24h <= 90 THEN 100 + (pm25_24h - 60) * 100 / 30
    WHEN pm25_24h <= 120 THEN 200 + (pm25_24h - 90) * 100 / 30
    ELSE 300 + (pm25_24h - 120) * 100 / 130 END) AS aqi FROM means
)
SELECT *, CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Satisfactory' WHEN aqi <= 200 THEN 'Moderate'
  WHEN aqi <= 300 THEN 'Poor' WHEN aqi <= 400 THEN 'Very Poor' ELSE 'Severe' END AS aqi_category FROM scored
"""
