"""SQL oracles: DuckDB statements of what jobs return, keyed by job name.

Each statement reads the raw tables registered as views under their table
names.  Only jobs whose whole result SQL can state have one.
"""

from __future__ import annotations

import importlib

_MODULES = ["airshed.plans.hotspots_sql", "airshed.plans.stations_sql", "airshed.plans.features_sql",
            "airshed.plans.fires_sql", "airshed.plans.satellite_sql", "airshed.plans.ingest_sql",
            "airshed.streaming.jobs_sql"]


def oracle_queries() -> dict[str, str]:
    """``{job name: DuckDB SQL}`` for every ``<NAME>_SQL`` constant of the oracle modules."""
    out: dict[str, str] = {}
    for name in _MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
