"""India's CPCB air quality index for PM2.5, its categories and map colours.

The index is piecewise linear in the 24-hour PM2.5 concentration (µg/m³).
It is neither rounded nor clamped: the first segment continues below zero and
the last one continues above 250 µg/m³ with the slope of the 250 segment, so
-6 gives -10 and 510 gives 600.  NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM2.5 breakpoints of the CPCB index as (concentration µg/m³, index value).
PM25_BREAKPOINTS = [(0.0, 0.0), (30.0, 50.0), (60.0, 100.0), (90.0, 200.0), (120.0, 300.0), (250.0, 400.0)]

# Slope of the open top segment: 100 index points per 130 µg/m³.
TOP_RISE, TOP_RUN = 100.0, 130.0

# Category names, from cleanest to worst.
CATEGORIES = ["Good", "Satisfactory", "Moderate", "Poor", "Very Poor", "Severe"]

# Inclusive upper index bound of each category but the last.
AQI_UPPER_BOUNDS = [50.0, 100.0, 200.0, 300.0, 400.0]

# Inclusive upper PM2.5 bound (µg/m³) of each category but the last.
PM25_UPPER_BOUNDS = [30.0, 60.0, 90.0, 120.0, 250.0]

# Map colour of each category when banded by the index.
AQI_COLORS = ["green", "yellow", "orange", "red", "purple", "darkred"]

# Map colour of each category when banded by the concentration.
PM25_COLORS = ["green", "lightgreen", "orange", "red", "purple", "darkred"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pm25_to_aqi(pm25: Column | str) -> Column:
    """Piecewise-linear CPCB index of a PM2.5 concentration, unrounded and unclamped."""
    c = _col(pm25)
    expr = None
    for (lo_c, lo_i), (hi_c, hi_i) in zip(PM25_BREAKPOINTS, PM25_BREAKPOINTS[1:]):
        piece = F.lit(lo_i) + (c - F.lit(lo_c)) * F.lit(hi_i - lo_i) / F.lit(hi_c - lo_c)
        expr = F.when(c <= hi_c, piece) if expr is None else expr.when(c <= hi_c, piece)
    top_c, top_i = PM25_BREAKPOINTS[-1]
    return expr.when(c.isNotNull(), F.lit(top_i) + (c - F.lit(top_c)) * F.lit(TOP_RISE) / F.lit(TOP_RUN))


def _banded(value: Column | str, bounds: list[float], labels: list[str]) -> Column:
    v = _col(value)
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(v <= bound, label) if expr is None else expr.when(v <= bound, label)
    return expr.when(v.isNotNull(), labels[-1])


def aqi_category(aqi: Column | str) -> Column:
    """Category of an index value: Good up to 50, ..., Very Poor up to 400, then Severe."""
    return _banded(aqi, AQI_UPPER_BOUNDS, CATEGORIES)


def pm25_category(pm25: Column | str) -> Column:
    """Category straight from the concentration: Good up to 30 µg/m³, ..., Severe above 250."""
    return _banded(pm25, PM25_UPPER_BOUNDS, CATEGORIES)


def aqi_color(aqi: Column | str) -> Column:
    """Map colour of an index value's category."""
    return _banded(aqi, AQI_UPPER_BOUNDS, AQI_COLORS)


def pm25_color(pm25: Column | str) -> Column:
    """Map colour of a concentration's category."""
    return _banded(pm25, PM25_UPPER_BOUNDS, PM25_COLORS)


# Concentrations at which each pollutant's index reaches 0, 50, 100, 200, 300 and 400:
# µg/m³, for CO mg/m³; CO and ozone as 8-hour means, the others as daily means.
INDEX_STEPS = [0.0, 50.0, 100.0, 200.0, 300.0, 400.0]
POLLUTANT_STEPS = {
    "pm25": [0, 30, 60, 90, 120, 250],
    "pm10": [0, 50, 100, 250, 350, 430],
    "no2": [0, 40, 80, 180, 280, 400],
    "so2": [0, 40, 80, 380, 800, 1600],
    "nh3": [0, 200, 400, 800, 1200, 1800],
    "co": [0, 1, 2, 10, 17, 34],
    "ozone": [0, 50, 100, 168, 208, 748],
}
HIGHEST_INDEX = 500.0


def pollutant_index(pollutant: str, concentration: Column | str) -> Column:
    """A pollutant's own index: linear between its steps, beyond them with the outer slopes, 500 at most."""
    c, steps = _col(concentration), POLLUTANT_STEPS[pollutant]
    pieces = [F.lit(lo_i) + (c - F.lit(float(lo))) * F.lit(hi_i - lo_i) / F.lit(float(hi - lo))
              for lo, hi, lo_i, hi_i in zip(steps, steps[1:], INDEX_STEPS, INDEX_STEPS[1:])]
    index = pieces[-1]
    for upper, piece in reversed(list(zip(steps[1:-1], pieces))):
        index = F.when(c <= float(upper), piece).otherwise(index)
    return F.when(c.isNotNull(), F.least(index, F.lit(HIGHEST_INDEX)))
