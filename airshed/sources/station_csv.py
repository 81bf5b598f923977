"""Per-city station CSV files: one file per site, the site named in the file name.

Files may order their columns differently or lack some, so files are grouped
by header line, each group is read with its own header, raw headers are
renamed to table names, and the groups are unioned by column name (absent
columns become NULL).  The site is the file name between a fixed prefix and
suffix, URL-decoded, so ``New%20Delhi`` reads as ``New Delhi``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.columns import ALL_MEASURES
from airshed.operators.timeseries import union_sources

# Raw CSV headers of the station files and the table column each becomes.
RAW_HEADERS = {
    "Timestamp": "ts",
    "PM2.5 (µg/m³)": "pm25",
    "PM10 (µg/m³)": "pm10",
    "NO (µg/m³)": "no",
    "NO2 (µg/m³)": "no2",
    "NOx (ppb)": "nox",
    "NH3 (µg/m³)": "nh3",
    "SO2 (µg/m³)": "so2",
    "CO (mg/m³)": "co",
    "Ozone (µg/m³)": "ozone",
    "AT (°C)": "air_temp",
    "RH (%)": "rh",
    "WS (m/s)": "wind_speed",
    "WD (deg)": "wind_dir",
    "RF (mm)": "rainfall",
    "BP (mmHg)": "pressure",
    "SR (W/mt2)": "solar_rad",
    "O Xylene (µg/m³)": "o_xylene",
    "Xylene (µg/m³)": "xylene",
    "Toluene (µg/m³)": "toluene",
    "Eth-Benzene (µg/m³)": "eth_benzene",
    "MP-Xylene (µg/m³)": "mp_xylene",
    "VWS (m/s)": "vws",
}

# File names look like <prefix><site><suffix>.
FILE_PREFIX = "City_wise_raw_data_15Min_2024_"
FILE_SUFFIX = "_15Min.csv"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_station_csv(spark: SparkSession, folder: str, prefix: str = FILE_PREFIX, suffix: str = FILE_SUFFIX,
                     headers: dict[str, str] = RAW_HEADERS, ts_format: str | None = None) -> DataFrame:
    """All station files in ``folder`` as ``(site, ts, <measures>)`` rows.

    Only the header line of each file is read on its own (the file count is
    the site count); the rows of each header group are read in one scan.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", f"{prefix}*{suffix}")
               .load(folder).select("path"))
    paths = [r["path"] for r in listing.collect()]
    groups: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        cols = tuple(spark.read.option("header", True).csv(p).columns)
        groups.setdefault(cols, []).append(p)
    measures = list(ALL_MEASURES)
    frames = []
    for cols, files in groups.items():
        raw = (spark.read.option("header", True).option("enforceSchema", False).csv(files)
               .select("*", F.col("_metadata.file_name").alias("__file")))
        keep = [c for c in cols if c in headers]
        typed = [F.col(_quote(c)).try_cast("double").alias(headers[c]) for c in keep if headers[c] != "ts"]
        ts_raw = [c for c in keep if headers[c] == "ts"]
        # An unreadable time becomes NULL and keeps its row.
        ts = (F.try_to_timestamp(F.col(_quote(ts_raw[0])), F.lit(ts_format)).cast("timestamp_ntz") if ts_format
              else F.col(_quote(ts_raw[0])).try_cast("timestamp_ntz")) if ts_raw else F.lit(None).cast("timestamp_ntz")
        name = F.regexp_replace(F.col("__file"), r"\+", "%2B")
        site = F.regexp_extract(F.url_decode(name), "^" + prefix + "(.*)" + suffix.replace(".", r"\.") + "$", 1)
        frames.append(raw.select(site.alias("site"), ts.alias("ts"), *typed))
    if not frames:
        schema = "site string, ts timestamp_ntz, " + ", ".join(f"{m} double" for m in measures)
        return spark.createDataFrame([], schema)
    out = union_sources(frames)
    for m in measures:
        if m not in out.columns:
            out = out.withColumn(m, F.lit(None).cast("double"))
    return out.select("site", "ts", *measures)
