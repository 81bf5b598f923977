"""GeoTIFF rasters: pixel values with their place on the map.

Striped and tiled files, plain or Deflate-compressed, with integer or floating-point
pixels of any size, one or more bands, and either byte order are read, including
files over 4 GB in the 64-bit variant.  Other compressions are refused by name.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Value types by their code in a tag: struct letter and size.
TAG_TYPES = {1: ("B", 1), 2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 6: ("b", 1), 7: ("s", 1), 8: ("h", 2), 9: ("i", 4),
             11: ("f", 4), 12: ("d", 8), 16: ("Q", 8), 17: ("q", 8)}
WIDTH, HEIGHT, BITS, COMPRESSION, SAMPLES, PLANAR, PREDICTOR, SAMPLE_FORMAT = 256, 257, 258, 259, 277, 284, 317, 339
STRIP_OFFSETS, STRIP_ROWS, STRIP_SIZES = 273, 278, 279
TILE_WIDTH, TILE_HEIGHT, TILE_OFFSETS, TILE_SIZES = 322, 323, 324, 325
PIXEL_SCALE, TIE_POINT, GEO_KEYS, NO_DATA = 33550, 33922, 34735, 42113
# Keys within GEO_KEYS: what a pixel's coordinates mean, and the codes of both kinds of reference system.
RASTER_TYPE, GEOGRAPHIC, PROJECTED = 1025, 2048, 3072
PLAIN, DEFLATE = (1,), (8, 32946)


def read_tags(content: bytes) -> tuple[str, dict[int, tuple]]:
    """Byte order and the values of every tag of the file's first image."""
    order = {b"II": "<", b"MM": ">"}.get(content[:2])
    version = struct.unpack_from(f"{order}H", content, 2)[0] if order else 0
    if version not in (42, 43):
        raise ValueError("not a TIFF file")
    # Letters of a count and an offset, and the bytes before the entries.
    letter, width = ("Q", 8) if version == 43 else ("I", 4)
    at = struct.unpack_from(f"{order}{letter}", content, 8 if version == 43 else 4)[0]
    entries = struct.unpack_from(f"{order}{'Q' if version == 43 else 'H'}", content, at)[0]
    at += 8 if version == 43 else 2
    tags = {}
    for i in range(at, at + entries * (4 + 2 * width), 4 + 2 * width):
        tag, kind, count = struct.unpack_from(f"{order}HH{letter}", content, i)
        if kind not in TAG_TYPES:
            continue
        code, size = TAG_TYPES[kind]
        place = i + 4 + width
        if size * count > width:
            place = struct.unpack_from(f"{order}{letter}", content, place)[0]
        tags[tag] = struct.unpack_from(f"{order}{count}{code}", content, place)
    return order, tags


def _undo_prediction(raw: bytes, rows: int, width: int, samples: int, dtype: np.dtype, predictor: int) -> np.ndarray:
    """Pixels of a block that may be stored as differences from their neighbours on the left."""
    if predictor == 3:  # differences of the bytes of a row, which stand sorted by their significance
        steps = np.frombuffer(raw, np.uint8).reshape(rows, -1, samples)
        planes = np.add.accumulate(steps, axis=1, dtype=np.uint8).reshape(rows, dtype.itemsize, width * samples)
        whole = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(dtype.newbyteorder(">"))
        return whole.reshape(rows, width, samples)
    pixels = np.frombuffer(raw, dtype).reshape(rows, width, samples)
    return np.add.accumulate(pixels, axis=1, dtype=dtype.newbyteorder("=")) if predictor == 2 else pixels


def read_geotiff(content: bytes) -> tuple[np.ndarray, dict]:
    """Pixels as (band, row, column) and ``x0, y0, dx, dy, crs, nodata`` of a GeoTIFF file."""
    order, tags = read_tags(content)
    width, height, samples = tags[WIDTH][0], tags[HEIGHT][0], tags.get(SAMPLES, (1,))[0]
    dtype = np.dtype(f"{order}{'_uif'[tags.get(SAMPLE_FORMAT, (1,))[0]]}{tags[BITS][0] // 8}")
    compression, predictor = tags.get(COMPRESSION, PLAIN)[0], tags.get(PREDICTOR, (1,))[0]
    if compression not in PLAIN + DEFLATE:
        raise ValueError(f"compression {compression} is not supported; use none or Deflate")
    if TILE_OFFSETS in tags:
        wide, high, offsets, sizes = tags[TILE_WIDTH][0], tags[TILE_HEIGHT][0], tags[TILE_OFFSETS], tags[TILE_SIZES]
    else:
        wide, high, offsets, sizes = width, min(tags.get(STRIP_ROWS, (height,))[0], height), tags[STRIP_OFFSETS], tags[STRIP_SIZES]
    apart = tags.get(PLANAR, (1,))[0] == 2  # each band has blocks of its own
    across, down = -(-width // wide), -(-height // high)
    nodata = tags.get(NO_DATA, (b"",))[0].split(b"\0")[0].strip()
    pixels = np.full((samples, height, width), float(nodata) if nodata else 0.0, np.float64)
    inner = 1 if apart else samples
    for k, (at, size) in enumerate(zip(offsets, sizes)):
        if not size:  # a block without data
            continue
        band, place = divmod(k, across * down)
        top, left = place // across * high, place % across * wide
        raw = content[at:at + size]
        raw = zlib.decompress(raw) if compression in DEFLATE else raw
        rows = len(raw) // (wide * inner * dtype.itemsize)
        block = _undo_prediction(raw, rows, wide, inner, dtype, predictor)[:height - top, :width - left]
        into = slice(band, band + 1) if apart else slice(None)
        pixels[into, top:top + block.shape[0], left:left + block.shape[1]] = block.transpose(2, 0, 1)
    return pixels, _place(tags) | {"nodata": float(nodata) if nodata else None}


def _place(tags: dict[int, tuple]) -> dict:
    if PIXEL_SCALE not in tags or TIE_POINT not in tags:
        raise ValueError("the file does not say where its pixels lie")
    dx, dy = tags[PIXEL_SCALE][:2]
    col, row, _, x, y = tags[TIE_POINT][:5]
    numbers = tags.get(GEO_KEYS, ())
    keys = {numbers[i]: numbers[i + 3] for i in range(4, len(numbers), 4)}
    half = 0.5 if keys.get(RASTER_TYPE) == 2 else 0.0  # coordinates of pixel centres instead of corners
    code = keys.get(PROJECTED, keys.get(GEOGRAPHIC))
    return {"x0": x - (col + half) * dx, "y0": y + (row + half) * dy, "dx": dx, "dy": -dy, "crs": f"EPSG:{code}" if code else ""}


def write_geotiff(pixels: np.ndarray, x0: float, y0: float, dx: float, dy: float, crs: str = "EPSG:4326",
                  nodata: float | None = None, tile: int | None = None, deflate: bool = False, rows: int = 64) -> bytes:
    """A GeoTIFF file with the (band, row, column) ``pixels`` as doubles.

    Blocks are square tiles of ``tile`` pixels (a multiple of 16), or strips of ``rows`` rows.
    """
    bands, height, width = pixels.shape
    wide, high = (tile, tile) if tile else (width, rows)
    blocks = []
    for top in range(0, height, high):
        for left in range(0, width, wide):
            part = pixels[:, top:top + high, left:left + wide].transpose(1, 2, 0)
            if tile:
                part = np.pad(part, ((0, high - part.shape[0]), (0, wide - part.shape[1]), (0, 0)))
            raw = np.ascontiguousarray(part, "<f8").tobytes()
            blocks.append(zlib.compress(raw) if deflate else raw)
    offsets = np.cumsum([8, *map(len, blocks)]).tolist()
    code = int(crs.rpartition(":")[2])
    tags = {WIDTH: ("I", width), HEIGHT: ("I", height), BITS: ("H", *[64] * bands), COMPRESSION: ("H", 8 if deflate else 1),
            262: ("H", 1), SAMPLES: ("H", bands), PLANAR: ("H", 1), SAMPLE_FORMAT: ("H", *[3] * bands),
            PIXEL_SCALE: ("d", dx, -dy, 0.0), TIE_POINT: ("d", 0.0, 0.0, 0.0, x0, y0, 0.0),
            GEO_KEYS: ("H", 1, 1, 0, 2, RASTER_TYPE, 0, 1, 1, GEOGRAPHIC, 0, 1, code)}
    tags |= ({TILE_WIDTH: ("I", wide), TILE_HEIGHT: ("I", high), TILE_OFFSETS: ("I", *offsets[:-1]), TILE_SIZES: ("I", *map(len, blocks))}
             if tile else {STRIP_OFFSETS: ("I", *offsets[:-1]), STRIP_ROWS: ("I", high), STRIP_SIZES: ("I", *map(len, blocks))})
    if nodata is not None:
        tags[NO_DATA] = ("s", repr(float(nodata)).encode() + b"\0")
    codes = {letter: (kind, size) for kind, (letter, size) in TAG_TYPES.items() if kind != 7}
    start = offsets[-1] + offsets[-1] % 2
    after = start + 2 + 12 * len(tags) + 4
    entries, values = b"", b""
    for tag, (letter, *content) in sorted(tags.items()):
        kind, size = codes[letter]
        raw = content[0] if letter == "s" else struct.pack(f"<{len(content)}{letter}", *content)
        entries += struct.pack("<HHI", tag, kind, len(raw) // size)
        if len(raw) > 4:
            entries += struct.pack("<I", after + len(values))
            values += raw + b"\0" * (len(raw) % 2)
        else:
            entries += raw.ljust(4, b"\0")
    return (b"II*\0" + struct.pack("<I", start) + b"".join(blocks) + b"\0" * (offsets[-1] % 2)
            + struct.pack("<H", len(tags)) + entries + struct.pack("<I", 0) + values)
