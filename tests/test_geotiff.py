"""GeoTIFF files of every layout come back with equal values and grid."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pytest

from airshed.sources.geotiff import read_geotiff, write_geotiff
from airshed.sources.raster_files import ingest_geotiff_rasters

GRID = {"x0": 68.1, "y0": 37.3, "dx": 0.7, "dy": -0.3}


def pixels(bands=2, height=37, width=45):
    values = np.random.default_rng(4).normal(size=(bands, height, width))
    values[0, 3, 5], values[0, 9, 9] = np.nan, -7.0
    return values


@pytest.mark.parametrize("layout", [{}, {"rows": 1}, {"rows": 100}, {"tile": 16}, {"tile": 64}])
@pytest.mark.parametrize("deflate", [False, True])
def test_layouts(layout, deflate):
    content = write_geotiff(pixels(), **GRID, nodata=-7.0, deflate=deflate, **layout)
    values, place = read_geotiff(content)
    np.testing.assert_array_equal(values, pixels())
    assert place == {**GRID, "crs": "EPSG:4326", "nodata": -7.0}


def tiff(order, tags, data):
    """A file made up for the test from tags of (type, letter, values), with its only strip at byte 8."""
    after, entries, more = 8 + len(data) + 2 + 12 * len(tags) + 4, b"", b""
    for tag, (kind, letter, *values) in sorted(tags.items()):
        raw = struct.pack(f"{order}{len(values)}{letter}", *values)
        entries += struct.pack(f"{order}HHI", tag, kind, len(values))
        entries += struct.pack(f"{order}I", after + len(more)) if len(raw) > 4 else raw.ljust(4, b"\0")
        more += raw if len(raw) > 4 else b""
    return ({"<": b"II", ">": b"MM"}[order] + struct.pack(f"{order}HI", 42, 8 + len(data)) + data
            + struct.pack(f"{order}H", len(tags)) + entries + b"\0" * 4 + more)


def plain_tags(width, height, bits, form, size, predictor):
    return {256: (4, "I", width), 257: (4, "I", height), 258: (3, "H", bits), 259: (3, "H", 8), 273: (4, "I", 8),
            278: (4, "I", height), 279: (4, "I", size), 317: (3, "H", predictor), 339: (3, "H", form),
            33550: (12, "d", 1.0, 1.0, 0.0), 33922: (12, "d", 0.0, 0.0, 0.0, 10.5, 20.0, 0.0)}


@pytest.mark.parametrize("order", "<>")
def test_stored_differences_and_byte_order(order):
    whole = np.array([[5, 9, 2], [-3, 4, 30000]], f"{order}i2")
    steps = np.diff(whole, axis=1, prepend=np.zeros((2, 1), whole.dtype)).astype(whole.dtype)
    data = zlib.compress(steps.tobytes())
    values, place = read_geotiff(tiff(order, plain_tags(3, 2, 16, 2, len(data), 2), data))
    assert values[0].tolist() == whole.tolist() and (place["x0"], place["y0"], place["nodata"]) == (10.5, 20.0, None)
    real = np.array([[1.5, -2.25, 1e9], [0.1, np.inf, 3.0]], ">f4")
    by_weight = real.view(np.uint8).reshape(2, 3, 4).transpose(0, 2, 1).reshape(2, 12)
    steps = np.diff(by_weight, axis=1, prepend=np.zeros((2, 1), np.uint8)).astype(np.uint8)
    data = zlib.compress(steps.tobytes())
    values, _ = read_geotiff(tiff(order, plain_tags(3, 2, 32, 3, len(data), 3), data))
    assert values[0].tolist() == real.astype(float).tolist()


def test_odd_files():
    with pytest.raises(ValueError, match="not a TIFF"):
        read_geotiff(b"PK\3\4 something")
    tags = plain_tags(1, 1, 16, 2, 2, 1) | {259: (3, "H", 5)}
    with pytest.raises(ValueError, match="compression 5"):
        read_geotiff(tiff("<", tags, b"\0\0"))


def test_cells_without_nodata(spark, scratch):
    for month, layout in ((1, {"tile": 16}), (12, {"deflate": True})):
        folder = os.path.join(scratch, "in", "HCHO")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"HCHO_2024_Month_{month}.tif"), "wb") as f:
            f.write(write_geotiff(pixels() + month, **GRID, nodata=month - 7.0, **layout))
    cells = ingest_geotiff_rasters(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out")).collect()
    assert len(cells) == 2 * (37 * 45 - 1)
    for c in cells:
        want = (pixels() + c.month)[0, c.row, c.col] if c.row in (3, 36) else c.value
        assert c.value == want or c.value is None and np.isnan(want)
        assert (c.variable, c.lat, c.lon) == ("HCHO", 37.3 + (c.row + 0.5) * -0.3, 68.1 + (c.col + 0.5) * 0.7)
    assert spark.read.parquet(os.path.join(scratch, "out", "grids")).count() == 2
