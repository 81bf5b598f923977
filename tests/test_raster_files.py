"""Raster files decoded on executors give strips and grids the raster jobs can read."""

from __future__ import annotations

import io
import os

import numpy as np

from airshed.operators import raster
from airshed.sources.raster_files import ingest_raster_files


def npz_decoder(content: bytes):
    data = np.load(io.BytesIO(content))
    return data["values"], {"x0": 68.0, "y0": 38.0, "dx": 1.5, "dy": -1.5, "crs": "EPSG:4326"}


def test_decoded_files_round_trip_to_cells(spark, scratch):
    rng = np.random.default_rng(0)
    arrays = {}
    for var in ("HCHO", "CO"):
        os.makedirs(os.path.join(scratch, "in", var))
        for m in (1, 2, 10):
            a = rng.normal(size=(1, 3, 4))
            a[0, 1, 2] = np.nan
            arrays[(var, m)] = a[0]
            with open(os.path.join(scratch, "in", var, f"{var}_2024_Month_{m}.tif"), "wb") as f:
                buf = io.BytesIO()
                np.savez(buf, values=a)
                f.write(buf.getvalue())
    strips, grids = ingest_raster_files(spark, os.path.join(scratch, "in"), npz_decoder, os.path.join(scratch, "out"))
    assert grids.count() == 6 and strips.count() == 6 * 3
    cells = raster.raster_cells(strips, 1).collect()
    assert len(cells) == 6 * 12
    for c in cells:
        want = arrays[(c.variable, c.month)][c.row, c.col]
        assert (c.value is None and np.isnan(want)) or c.value == want
    g = raster.grid_table(grids).collect()
    assert {(r.variable, r.month) for r in g} == {(v, m) for v in ("HCHO", "CO") for m in (1, 2, 10)}
