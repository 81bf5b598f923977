"""Weather cubes in classic NetCDF files, read by slices of time.

A cube holds variables over time, latitude and longitude.  The file's header tells
where each variable begins, so a task reads the bytes of its own time steps only,
however large the file is.  Versions 1, 2 and 5 of the classic format are read,
with record variables, packed integers and missing values; files in the newer
HDF5-based format are refused.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from airshed.columns import WEATHER_VARIABLES

# Number types by their code in the file; all numbers are big-endian.
TYPES = {1: "i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8", 7: "u1", 8: ">u2", 9: ">u4", 10: ">i8", 11: ">u8"}
DIMENSION, VARIABLE, ATTRIBUTE = 10, 11, 12
SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
# Bytes of the file that a task reads at once.
SLICE_BYTES = 32_000_000


@dataclass(frozen=True)
class CubeVariable:
    """Where a variable lies: the first byte, the bytes from one step of its first axis to the next, and its type."""

    name: str
    axes: tuple[str, ...]
    shape: tuple[int, ...]
    dtype: str
    begin: int
    step: int
    attributes: dict

    def read(self, source: io.IOBase, first: int, count: int) -> np.ndarray:
        """``count`` steps from ``first`` on, unpacked to doubles, with NaN where a value is missing."""
        inner = self.shape[1:]
        size = int(np.prod(inner)) * np.dtype(self.dtype).itemsize
        # Steps of one variable lie side by side unless it shares its records with others.
        runs = [(first, count)] if self.step == size else [(i, 1) for i in range(first, first + count)]
        raw = b""
        for at, steps in runs:
            source.seek(self.begin + at * self.step)
            raw += source.read(size * steps)
        packed = np.frombuffer(raw, self.dtype).reshape(count, *inner)
        values = packed.astype(np.float64)
        for mark in ("_FillValue", "missing_value"):
            if mark in self.attributes:
                values[packed == self.attributes[mark]] = np.nan
        return values * self.attributes.get("scale_factor", 1.0) + self.attributes.get("add_offset", 0.0)


def open_input(path: str) -> io.BufferedReader:
    store, inner = pafs.FileSystem.from_uri(path)
    return io.BufferedReader(store.open_input_file(inner))


def read_header(source: io.IOBase) -> dict[str, CubeVariable]:
    """All variables of a file by name."""
    magic = source.read(4)
    if magic[:3] != b"CDF" or magic[3] not in (1, 2, 5):
        raise ValueError("not a classic NetCDF file; convert newer files with a tool such as nccopy -k cdf5")
    wide = magic[3] == 5

    def number(big: bool = wide) -> int:
        return struct.unpack(">q" if big else ">i", source.read(8 if big else 4))[0]

    def padded(size: int) -> bytes:
        return source.read(size + -size % 4)[:size]

    def entries(tag: int) -> range:
        found, count = number(False), number()
        if found not in (0, tag):
            raise ValueError(f"unexpected list {found} in the header")
        return range(count)

    def attributes() -> dict:
        out = {}
        for _ in entries(ATTRIBUTE):
            name, kind, count = padded(number()).decode(), TYPES[number(False)], number()
            values = np.frombuffer(padded(count * np.dtype(kind).itemsize), kind)
            out[name] = values.tobytes().decode("utf-8", "replace") if kind == "S1" else values[0] if count else None
        return out

    records = number()
    dims = [(padded(number()).decode(), number()) for _ in entries(DIMENSION)]
    attributes()
    found = []
    for _ in entries(VARIABLE):
        name = padded(number()).decode()
        axes = [dims[number()] for _ in range(number())]
        own, kind, size = attributes(), TYPES[number(False)], number()
        found.append((name, axes, own, kind, size, number(magic[3] != 1)))
    # A dimension of length 0 grows with the records; records hold one step of each of its variables.
    in_records = [f for f in found if f[1] and f[1][0][1] == 0]

    def inner_bytes(axes: list[tuple[str, int]], kind: str) -> int:
        return int(np.prod([n for _, n in axes[1:]])) * np.dtype(kind).itemsize

    sizes = [inner_bytes(f[1], f[3]) for f in in_records]
    record = sizes[0] if len(sizes) == 1 else sum(s + -s % 4 for s in sizes)
    return {name: CubeVariable(
        name, tuple(a for a, _ in axes), tuple(n or records for _, n in axes), kind, begin,
        record if axes and axes[0][1] == 0 else inner_bytes(axes, kind), own)
        for name, axes, own, kind, _, begin in found}


def axis_values(source: io.IOBase, variable: CubeVariable) -> np.ndarray:
    """The values of a coordinate; times, which name a unit and a start, as microseconds since 1970."""
    values = variable.read(source, 0, variable.shape[0])
    unit, since, start = variable.attributes.get("units", "").partition(" since ")
    if since:
        origin = np.datetime64(start.strip().rstrip("Z").replace(" ", "T", 1).split("+")[0].split(" ")[0], "us")
        return np.round(values * SECONDS[unit.strip().rstrip("s").lower()] * 1e6).astype(np.int64) + origin.astype(np.int64)
    if len(np.unique(values)) < len(values):
        raise ValueError(f"repeated values on the axis {variable.name}")
    return values


def cube_rows(spark: SparkSession, path: str, variables: list[str] = WEATHER_VARIABLES,
              slice_steps: int | None = None) -> DataFrame:
    """(valid_time, latitude, longitude, variables...) for every node and time of the cube at ``path``.

    A variable that the file lacks is NULL.  The file is cut into slices of
    ``slice_steps`` time steps, by default as many as ``SLICE_BYTES`` hold.
    """
    with open_input(path) as source:
        header = read_header(source)
        held = [header[v] for v in variables if v in header]
        if not held or any(len(v.axes) != 3 or v.axes != held[0].axes for v in held):
            raise ValueError(f"{path} must hold variables over time, latitude and longitude")
        times, lats, lons = (axis_values(source, header[a]) for a in held[0].axes)
    plane = len(lats) * len(lons)
    steps = slice_steps or max(1, SLICE_BYTES // (8 * plane * len(held)))
    slices = -(-len(times) // steps)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in (i.as_py() for b in batches for i in b.column(0)):
            part = times[first:first + steps]
            columns = {"valid_time": pa.array(np.repeat(part, plane)).cast(pa.timestamp("us")),
                       "latitude": np.tile(np.repeat(lats, len(lons)), len(part)),
                       "longitude": np.tile(lons, len(part) * len(lats))}
            with open_input(path) as source:
                for v in held:
                    columns[v.name] = v.read(source, first, len(part)).ravel()
            for name in set(variables) - set(columns):
                columns[name] = pa.nulls(len(part) * plane, pa.float64())
            yield pa.RecordBatch.from_pydict({c: columns[c] for c in ["valid_time", "latitude", "longitude", *variables]})

    fields = "valid_time timestamp_ntz, latitude double, longitude double, " + ", ".join(f"{v} double" for v in variables)
    return spark.range(0, len(times), steps, max(1, slices)).mapInArrow(read, fields)


def write_cube(path: str, times: np.ndarray, latitudes: np.ndarray, longitudes: np.ndarray,
               variables: dict[str, np.ndarray]) -> None:
    """Write arrays over (time, latitude, longitude) as doubles into a classic NetCDF file of version 2."""
    def text(value: str) -> bytes:
        raw = value.encode()
        return struct.pack(">i", len(raw)) + raw + b"\0" * (-len(raw) % 4)

    axes = {"valid_time": times.astype("datetime64[us]").astype(np.int64) / 1e6, "latitude": latitudes, "longitude": longitudes}
    arrays = {**{k: (k,) for k in axes}, **{k: tuple(axes) for k in variables}}
    units = struct.pack(">ii", ATTRIBUTE, 1) + text("units") + struct.pack(">i", 2) + text("seconds since 1970-01-01")
    none = struct.pack(">ii", 0, 0)

    def header(begin: int) -> bytes:
        out = b"CDF\2" + struct.pack(">iii", 0, DIMENSION, len(axes))
        out += b"".join(text(k) + struct.pack(">i", len(v)) for k, v in axes.items()) + none
        out += struct.pack(">ii", VARIABLE, len(arrays))
        for name, over in arrays.items():
            size = 8 * int(np.prod([len(axes[a]) for a in over]))
            out += text(name) + struct.pack(f">{len(over) + 1}i", len(over), *(list(axes).index(a) for a in over))
            out += (units if name == "valid_time" else none) + struct.pack(">iIq", 6, min(size, 2 ** 32 - 1), begin)
            begin += size
        return out

    store, inner = pafs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inner, compression=None) as out:
        out.write(header(len(header(0))))
        for values in (*axes.values(), *variables.values()):
            for step in np.atleast_1d(values):
                out.write(np.asarray(step, ">f8").tobytes())
