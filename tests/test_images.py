"""Thumbnails: decoding, nearest-neighbour pixels and the error rows."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from plover.operators.images import BATCH_BYTES, INTERLACED, InvalidImage, decode_png, resize_nearest, thumbnail_batches
from plover.plans import thumbnails


def make_png(pixels: np.ndarray, color_type: int, filter_type: int = 0) -> bytes:
    """A PNG of made-up pixels, each row written with ``filter_type`` (0 or 1)."""
    h, w = pixels.shape[:2]
    flat = pixels.reshape(h, -1).astype(np.int64)
    bpp = flat.shape[1] // w
    raw = bytearray()
    for row in flat:
        raw.append(filter_type)
        if filter_type == 1:
            diff = row.copy()
            diff[bpp:] = (row[bpp:] - row[:-bpp]) & 0xFF
            raw.extend(diff.astype(np.uint8).tobytes())
        else:
            raw.extend(row.astype(np.uint8).tobytes())

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(raw)))
            + chunk(b"IEND", b""))


def test_decode_and_resize():
    px = (np.arange(3 * 5 * 3) * 7 % 256).astype(np.uint8).reshape(3, 5, 3)
    for ft in (0, 1):
        assert np.array_equal(decode_png(make_png(px, 2, ft)), px)
    out = resize_nearest(px, 300, 300)
    assert out.shape == (300, 300, 3)
    for x, y in [(0, 0), (299, 299), (59, 100), (60, 200)]:
        assert np.array_equal(out[y, x], px[(2 * y + 1) * 3 // 600, (2 * x + 1) * 5 // 600])


def test_gray_with_alpha_becomes_rgba():
    px = np.array([[[10, 200], [30, 0]]], dtype=np.uint8)
    assert decode_png(make_png(px, 4)).tolist() == [[[10, 10, 10, 200], [30, 30, 30, 0]]]


def test_thumbnail_rows(spark, scratch):
    wide = np.array([[[10, 20, 30], [40, 50, 60]]], dtype=np.uint8)  # 2 x 1 RGB
    gray = np.array([[1, 2], [3, 4]], dtype=np.uint8)[:, :, None]
    good = make_png(wide, 2)
    objects = [("b/a.png/1", "b", "a.png", 1, good), ("b/g.png/1", "b", "g.png", 1, make_png(gray, 0)),
               ("b/bad.png/1", "b", "bad.png", 1, good[:40])]
    spark.createDataFrame(objects, "object_id string, bucket string, name string, generation long, "
                                   "content binary").write.parquet(f"{scratch}/stored_objects.parquet")

    def notice(mid, attrs):
        return (mid, attrs)

    notices = [notice("1", {"bucketId": "b", "objectId": "a.png", "eventType": "OBJECT_FINALIZE"}),
               notice("1", {"bucketId": "b", "objectId": "a.png", "eventType": "OBJECT_FINALIZE"}),
               notice("2", {"bucketId": "b", "objectId": "g.png", "eventType": "OBJECT_FINALIZE"}),
               notice("3", {"bucketId": "b", "objectId": "bad.png", "eventType": "OBJECT_FINALIZE"}),
               notice("4", {"bucketId": "other", "objectId": "a.png", "eventType": "OBJECT_FINALIZE"}),
               notice("5", {"objectId": "a.png", "eventType": "OBJECT_FINALIZE"}),
               notice("6", {"bucketId": "b", "objectId": "a.png", "eventType": "OBJECT_DELETE"})]
    (spark.createDataFrame(notices, "message_id string, attributes map<string,string>")
     .write.parquet(f"{scratch}/upload_notices.parquet"))
    rows = {r.message_id: r for r in thumbnails.thumbnails(spark, scratch).collect()}
    assert {k: r.status for k, r in rows.items()} == {"1": "ok", "2": "ok", "3": "corrupt", "4": "missing_object",
                                                     "5": "missing_attribute"}
    a = rows["1"]
    assert a.name == "thumbnail -a.png" and (a.width, a.height, a.n_channels) == (300, 300, 3)
    img = np.frombuffer(a.data, dtype=np.uint8).reshape(300, 300, 3)
    assert (img[:, :150] == [10, 20, 30]).all() and (img[:, 150:] == [40, 50, 60]).all()
    assert rows["2"].n_channels == 1 and len(rows["2"].data) == 300 * 300
    assert rows["3"].data is None and rows["4"].width is None


def test_interlaced_and_malformed():
    px = (np.arange(9 * 7 * 3) * 11 % 256).astype(np.uint8).reshape(9, 7, 3)
    parts = [px[y::dy, x::dx] for x, y, dx, dy in INTERLACED]
    raw = b"".join(b"\0" + row.tobytes() for part in parts for row in part)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    def png(header, *extra):
        return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + b"".join(extra)
                + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))

    header = struct.pack(">IIBBBBB", 7, 9, 8, 2, 0, 0, 1)
    assert np.array_equal(decode_png(png(header)), px)
    for broken in (png(header[:5]), png(header, chunk(b"PLTE", b"1234")), png(struct.pack(">IIBBBBB", 1 << 30, 1 << 30, 8, 2, 0, 0, 0)), b""):
        with pytest.raises(InvalidImage):
            decode_png(broken)


def test_thumbnails_leave_python_in_small_batches():
    pngs = [make_png(np.full((1, 1, 4), k, np.uint8), 6) if k % 50 else None for k in range(200)]
    made = list(thumbnail_batches(iter([pa.array(pngs, pa.binary())]), 300, 300))
    assert max(batch.nbytes for batch in made) < 1.1 * BATCH_BYTES < 200 * 300 * 300 * 4
    rows = [row for batch in made for row in batch.to_pylist()]
    assert [row["status"] for row in rows] == ["ok" if png else "corrupt" for png in pngs]
    assert all(row["data"][0] == k for k, row in enumerate(rows) if row["data"])
