"""Weather cubes decoded on executors flatten to one row per node and time."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest

from airshed.sources.grid_files import ingest_cube_files


def npz_cube(content: bytes):
    d = np.load(io.BytesIO(content))
    return d["times"], d["lats"], d["lons"], {k: d[k] for k in ("u10", "t2m")}


def _write(folder, name, times, lats, lons, seed):
    rng = np.random.default_rng(seed)
    shape = (len(times), len(lats), len(lons))
    buf = io.BytesIO()
    np.savez(buf, times=np.array(times, dtype="datetime64[s]"), lats=np.array(lats), lons=np.array(lons),
             u10=rng.normal(size=shape), t2m=280 + rng.normal(size=shape))
    with open(os.path.join(folder, name), "wb") as f:
        f.write(buf.getvalue())


def test_cubes_flatten_to_lattice_rows(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write(src, "jan.nc", ["2024-01-01T00:00", "2024-01-01T12:00"], [30.0, 29.0, 28.0], [70.0, 71.0], 1)
    _write(src, "feb.nc", ["2024-02-01T00:00"], [30.0, 29.0, 28.0], [70.0, 71.0], 2)
    df = ingest_cube_files(spark, src, npz_cube, os.path.join(scratch, "out"))
    rows = df.collect()
    assert len(rows) == (2 + 1) * 3 * 2
    assert {r.date.isoformat() for r in rows} == {"2024-01-01", "2024-02-01"}
    assert all(r.v10 is None and r.t2m > 270 for r in rows)


def test_repeated_node_and_time_fails(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write(src, "a.nc", ["2024-01-01T00:00"], [30.0], [70.0], 1)
    _write(src, "b.nc", ["2024-01-01T00:00"], [30.0], [70.0], 2)
    with pytest.raises(ValueError):
        ingest_cube_files(spark, src, npz_cube, os.path.join(scratch, "out"))
