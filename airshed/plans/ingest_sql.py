"""DuckDB SQL stating what the ingest jobs return, over the raw tables as views."""

from airshed.columns import ALL_MEASURES, CONCENTRATIONS, MEASURES
from airshed.plans.hotspots_sql import INGEST_RASTER_CELLS_SQL


def _clean(m: str) -> str:
    return f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END"


INGEST_STATION_READINGS_SQL = (
    "SELECT site, monitor_id, ts, CAST(ts AS DATE) AS date, "
    + ", ".join(f"{_clean(m)} AS {m}" for m in MEASURES) + ", received_at FROM readings"
)


def _check(m: str) -> str:
    neg = f" WHEN {m} < 0 THEN 'negative:{m}'" if m in CONCENTRATIONS else ""
    return f"CASE WHEN isnan({m}) THEN 'nan:{m}'{neg} END"


VALIDATE_STATION_READINGS_SQL = (
    "WITH r AS (SELECT site, monitor_id, ts, received_at, concat_ws(';', "
    + ", ".join(_check(m) for m in ALL_MEASURES) + ") AS reasons FROM readings) "
    "SELECT * FROM r WHERE reasons <> ''"
)

UPSERT_STATION_READINGS_SQL = (
    "WITH c AS (SELECT monitor_id, ts, site, " + ", ".join(f"{_clean(m)} AS {m}" for m in MEASURES)
    + ", received_at FROM readings), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY monitor_id, ts ORDER BY received_at DESC, "
    "(pm25 IS NOT NULL) DESC, pm25 DESC, site DESC, "
    + ", ".join(f"{m} DESC NULLS LAST" for m in MEASURES[1:]) + ") AS rn FROM c) "
    "SELECT monitor_id, ts, site, " + ", ".join(MEASURES) + ", received_at FROM ranked WHERE rn = 1"
)

INCREMENTAL_RASTER_INGEST_SQL = INGEST_RASTER_CELLS_SQL
