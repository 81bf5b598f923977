"""Scalar column expressions: AQI conversion, categories, hexagon centres, labels."""

from airshed.functions.aqi import (
    aqi_category,
    aqi_color,
    pm25_category,
    pm25_color,
    pm25_to_aqi,
)
from airshed.functions.hexbin import hex_centre
from airshed.functions.values import decimal_text, nan_to_null

__all__ = [
    "aqi_category",
    "aqi_color",
    "decimal_text",
    "hex_centre",
    "nan_to_null",
    "pm25_category",
    "pm25_color",
    "pm25_to_aqi",
]
