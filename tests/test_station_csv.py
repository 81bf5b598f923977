"""Station CSV files with reordered and missing columns read back aligned by name."""

from __future__ import annotations

import datetime as dt
import os

from airshed.sources.sinks import export_sorted_csv, read_csv_export, same_rows
from airshed.sources.station_csv import read_station_csv


def _write(folder, site, header, rows):
    name = f"City_wise_raw_data_15Min_2024_{site}_15Min.csv"
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_headers_aligned_by_name_and_site_from_file_name(spark, scratch):
    # Made-up station files; the second has its columns reordered and lacks NO2.
    _write(scratch, "Patna", ["Timestamp", "PM2.5 (µg/m³)", "NO2 (µg/m³)"],
           [["2024-01-01 00:00:00", "10.5", "3.0"], ["2024-01-01 00:15:00", "", "4.0"]])
    _write(scratch, "New Delhi", ["PM2.5 (µg/m³)", "Timestamp", "RH (%)"],
           [["99.0", "2024-01-02 00:00:00", "55"]])
    df = read_station_csv(spark, scratch)
    got = {(r.site, r.ts): (r.pm25, r.no2, r.rh) for r in df.collect()}
    assert got == {
        ("Patna", dt.datetime(2024, 1, 1, 0, 0)): (10.5, 3.0, None),
        ("Patna", dt.datetime(2024, 1, 1, 0, 15)): (None, 4.0, None),
        ("New Delhi", dt.datetime(2024, 1, 2, 0, 0)): (99.0, None, 55.0),
    }
    assert df.columns[:3] == ["site", "ts", "pm25"] and len(df.columns) == 24


def test_unreadable_times_keep_their_rows(spark, scratch):
    # A made-up station file.
    _write(scratch, "Agra", ["Timestamp", "PM2.5 (µg/m³)"], [["NA", "1"], ["2024-01-01 00:00:00", "2"], ["", "3"]])
    assert sorted((str(r.ts), r.pm25) for r in read_station_csv(spark, scratch).collect()) == [
        ("2024-01-01 00:00:00", 2.0), ("None", 1.0), ("None", 3.0)]
    slashes = read_station_csv(spark, scratch, ts_format="dd/MM/yyyy")
    assert slashes.where("ts IS NULL").count() == 3


def test_exported_texts_come_back(spark, scratch):
    names = ["a\nb", "", None, 'quo"te', "back\\slash\\", " padded ", "comma, there", "NULL"]
    df = spark.createDataFrame([(n, i, None if i % 2 else 0.1 * i) for i, n in enumerate(names)], "site string, day int, v double")
    export_sorted_csv(df, scratch + "/csv", ["site", "day"])
    assert same_rows(df, read_csv_export(spark, scratch + "/csv", df.schema))
