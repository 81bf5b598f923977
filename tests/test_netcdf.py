"""Cubes come back equal whatever the slices; record variables, packed values and odd files."""

from __future__ import annotations

import io
import os
import struct

import numpy as np
import pytest

from airshed.columns import WEATHER_VARIABLES
from airshed.sources import netcdf
from airshed.sources.grid_files import ingest_netcdf_cube

TIMES = np.array(["2024-02-28T00:00", "2024-02-28T12:00", "2024-02-29T00:00", "2024-03-01T12:00:00.25"], "datetime64[us]")
LATS, LONS = np.array([31.0, 30.5, 30.0]), np.array([70.0, 71.25])


def cube(path):
    rng = np.random.default_rng(2)
    values = {v: rng.normal(size=(4, 3, 2)) for v in WEATHER_VARIABLES if v != "blh"}
    values["u10"][1, 2, 0] = np.nan
    netcdf.write_cube(path, TIMES, LATS, LONS, values)
    return values


def test_any_slices_give_the_same_rows(spark, scratch):
    path = os.path.join(scratch, "in", "cube.nc")
    values = cube(path)
    rows = [ingest_netcdf_cube(spark, path, os.path.join(scratch, f"out{n}"), n).collect() for n in (1, 3, None)]
    assert sorted(map(str, rows[0])) == sorted(map(str, rows[1])) == sorted(map(str, rows[2]))
    assert len(rows[0]) == 4 * 3 * 2
    for r in rows[0]:
        at = (int(np.flatnonzero(np.datetime64(r.valid_time) == TIMES)[0]), int(np.flatnonzero(r.latitude == LATS)[0]),
              int(np.flatnonzero(r.longitude == LONS)[0]))
        assert r.blh is None and r.date == r.valid_time.date()
        for v, array in values.items():
            assert r[v] == array[at] or r[v] is None and np.isnan(array[at])
    names = {r["name"] for r in spark.read.parquet(os.path.join(scratch, "out1", "variables")).collect()}
    assert names == {"valid_time", "latitude", "longitude", *values}


def test_tasks_read_only_their_slice(scratch, monkeypatch):
    path = os.path.join(scratch, "cube.nc")
    cube(path)

    class Counting(io.FileIO):
        taken = 0

        def read(self, size=-1):
            got = super().read(size)
            self.taken += len(got)
            return got

    with open(path, "rb") as f:
        header = netcdf.read_header(f)
    source = Counting(path)
    header["t2m"].read(source, 2, 1)
    assert source.taken == 3 * 2 * 8


def test_records_and_packed_values():
    """A file made up for the test: two variables of shorts that share their records."""
    def text(value):
        return struct.pack(">i", len(value)) + value.encode() + b"\0" * (-len(value) % 4)

    def number(name, kind, value):
        return text(name) + struct.pack(">ii", {"h": 3, "d": 6}[kind], 1) + struct.pack(f">{kind}", value).ljust(4, b"\0")

    def file(begin):
        head = b"CDF\1" + struct.pack(">iii", 2, 10, 2) + text("time") + struct.pack(">i", 0) + text("x") + struct.pack(">i", 3)
        head += struct.pack(">iiii", 0, 0, 11, 2)
        for k, name in enumerate(("a", "b")):
            head += text(name) + struct.pack(">iii", 2, 0, 1) + struct.pack(">ii", 12, 3) + number("scale_factor", "d", 0.5)
            head += number("add_offset", "d", 10.0) + number("_FillValue", "h", -1) + struct.pack(">iii", 3, 8, begin + 8 * k)
        return head

    data = b"".join(struct.pack(">hhhxx", *v) for v in ((1, 2, 3), (4, 5, 6), (7, -1, 9), (10, 11, 12)))
    source = io.BytesIO(file(len(file(0))) + data)
    header = netcdf.read_header(source)
    assert header["a"].shape == (2, 3)
    np.testing.assert_array_equal(header["a"].read(source, 0, 2), [[10.5, 11, 11.5], [13.5, np.nan, 14.5]])
    np.testing.assert_array_equal(header["b"].read(source, 1, 1), [[15, 15.5, 16]])


def test_other_files_are_refused(spark, scratch):
    with pytest.raises(ValueError, match="classic NetCDF"):
        netcdf.read_header(io.BytesIO(b"\x89HDF\r\n\x1a\n"))
    path = os.path.join(scratch, "twice.nc")
    netcdf.write_cube(path, TIMES[:1], np.array([1.0, 1.0]), LONS, {"u10": np.zeros((1, 2, 2))})
    with pytest.raises(ValueError, match="repeated"):
        netcdf.cube_rows(spark, path)
