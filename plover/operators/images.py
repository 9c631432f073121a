"""Image thumbnails: PNG decoding and nearest-neighbour resampling.

Decoding runs in Arrow batches; each image is a few kilobytes, so the per-row
Python work is a small helper and the batch, join and write work stays in Spark.  Supported input: 8-bit PNG, interlaced or not, in
gray, RGB or RGBA (plus palette and gray-with-alpha, expanded).  Anything
else, including truncated files and files with a bad checksum, is reported as
corrupt.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channels per PNG colour type: gray, RGB, palette, gray+alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

# The seven passes of an interlaced PNG: first column and row, and the steps between them.
INTERLACED = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]

THUMBNAIL_SCHEMA = T.StructType([T.StructField("status", T.StringType()),
                                 T.StructField("width", T.IntegerType()),
                                 T.StructField("height", T.IntegerType()),
                                 T.StructField("n_channels", T.IntegerType()),
                                 T.StructField("data", T.BinaryType())])

# Most bytes of pixels that leave Python in one batch.
BATCH_BYTES = 16 << 20


class InvalidImage(ValueError):
    """The bytes are not a supported, well-formed PNG."""


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    while pos < len(data):
        if pos + 8 > len(data):
            raise InvalidImage("truncated chunk header")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > len(data):
            raise InvalidImage("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise InvalidImage("bad chunk checksum")
        yield kind, body
        pos = end


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: bytes, width: int, height: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    lines = np.frombuffer(raw, np.uint8).reshape(height, stride + 1)
    out = np.zeros((height, stride), np.uint8)
    above = np.zeros(stride, np.uint8)
    for y, (kind, line) in enumerate(zip(lines[:, 0].tolist(), lines[:, 1:])):
        if kind == 0:
            out[y] = line
        elif kind == 1:
            out[y] = np.cumsum(line.reshape(width, bpp), axis=0, dtype=np.uint8).reshape(stride)
        elif kind == 2:
            out[y] = line + above
        elif kind in (3, 4):
            now, up = line.tolist(), above.tolist()
            for x in range(stride):
                left, corner = (now[x - bpp], up[x - bpp]) if x >= bpp else (0, 0)
                now[x] = (now[x] + ((left + up[x]) >> 1 if kind == 3 else _paeth(left, up[x], corner))) & 0xFF
            out[y] = now
        else:
            raise InvalidImage("unknown filter type")
        above = out[y]
    return out


def decode_png(data: bytes | None) -> np.ndarray:
    """Pixels of an 8-bit PNG as an array of shape (height, width, channels); :class:`InvalidImage` for anything else."""
    try:
        return _decoded(data or b"")
    except (ValueError, struct.error, zlib.error) as error:
        raise InvalidImage(str(error)) from error


def _decoded(data: bytes) -> np.ndarray:
    if not data.startswith(PNG_SIGNATURE):
        raise InvalidImage("not a PNG")
    header, idat, palette, alpha, ended = None, [], None, None, False
    for kind, body in _chunks(data):
        if header is None and kind != b"IHDR":
            raise InvalidImage("IHDR must come first")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            alpha = np.frombuffer(body, dtype=np.uint8)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
    if header is None or not ended or not idat:
        raise InvalidImage("missing chunks")
    width, height, depth, color, _, _, interlace = header
    if depth != 8 or color not in _CHANNELS or interlace > 1 or width == 0 or height == 0:
        raise InvalidImage("unsupported PNG layout")
    bpp = _CHANNELS[color]
    passes = [(x, y, dx, dy, -((x - width) // dx), -((y - height) // dy))
              for x, y, dx, dy in (INTERLACED if interlace else [(0, 0, 1, 1)]) if x < width and y < height]
    sizes = [h * (w * bpp + 1) for *_, w, h in passes]
    unpacker = zlib.decompressobj()
    raw = unpacker.decompress(b"".join(idat), sum(sizes) + 1)  # no more, whatever the file claims
    if len(raw) != sum(sizes) or not unpacker.eof:
        raise InvalidImage("image data has the wrong size")
    pixels, at = np.zeros((height, width, bpp), np.uint8), 0
    for (x, y, dx, dy, w, h), size in zip(passes, sizes):
        pixels[y::dy, x::dx] = _unfilter(raw[at:at + size], w, h, bpp).reshape(h, w, bpp)
        at += size
    if color == 3:
        if palette is None or int(pixels.max()) >= len(palette):
            raise InvalidImage("bad palette index")
        rgb = palette[pixels[:, :, 0]]
        if alpha is not None:
            a = np.full(len(palette), 255, dtype=np.uint8)
            a[:len(alpha)] = alpha[:len(palette)]
            rgb = np.concatenate([rgb, a[pixels[:, :, 0]][:, :, None]], axis=2)
        pixels = rgb
    return pixels[:, :, [0, 0, 0, 1]] if color == 4 else pixels  # gray with alpha has no layout of its own


def resize_nearest(pixels: np.ndarray, width: int, height: int) -> np.ndarray:
    """Nearest-neighbour resample to exactly ``width`` x ``height``, ignoring aspect ratio.

    Output pixel (x, y) copies source pixel (floor((x + 0.5) w / width),
    floor((y + 0.5) h / height)).
    """
    h, w = pixels.shape[:2]
    xs = ((np.arange(width) * 2 + 1) * w) // (2 * width)
    ys = ((np.arange(height) * 2 + 1) * h) // (2 * height)
    return pixels[ys][:, xs]


def _thumbnail(data: bytes | None, width: int, height: int) -> dict:
    try:
        px = resize_nearest(decode_png(data), width, height)
    except InvalidImage:
        return {"status": "corrupt"}
    return {"status": "ok", "width": width, "height": height, "n_channels": int(px.shape[2]), "data": px.tobytes()}


def thumbnail_batches(batches: Iterator[pa.Array], width: int, height: int) -> Iterator[pa.Array]:
    """The thumbnails of PNG files as structs, in the same order but in batches of at most :data:`BATCH_BYTES` of pixels."""
    kind, rows = to_arrow_type(THUMBNAIL_SCHEMA), max(1, BATCH_BYTES // (4 * width * height))
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield pa.array([_thumbnail(png.as_py(), width, height) for png in batch.slice(start, rows)], kind)


def thumbnail_column(content: Column | str, width: int = 300, height: int = 300) -> Column:
    """Struct (status, width, height, n_channels, data) of the thumbnail of PNG bytes.

    Thumbnails are far larger than most files they are made from, so they leave Python in
    small batches, however many images come in at once.
    """
    @F.arrow_udf(THUMBNAIL_SCHEMA)
    def make(images: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return thumbnail_batches(images, width, height)

    return make(F.col(content) if isinstance(content, str) else content)
