"""Tests for downloading, hashing and embedding images. All hosts and responses are mocked."""

import io
import struct
import uuid
import zlib
from pathlib import Path
from urllib.error import HTTPError

import numpy as np
import pytest
from pyspark.sql import DataFrame

from claimloom.functions.pictures import thumbnail_pixels
from claimloom.operators.entities import canonicalise
from claimloom.sources import web
from tests.support.rows import create_df, table, make_thumbnail


def _create_links_df(*pairs: tuple[str, str]) -> DataFrame:
    return create_df(
        "subreddit string, post_id string, url string", [("s", *pair) for pair in pairs]
    )


def _encode_png(greyscale: np.ndarray) -> bytes:
    def pack_chunk(tag: bytes, data: bytes) -> bytes:
        return struct.pack(
            f">I4s{len(data)}sI", len(data), tag, data, zlib.crc32(tag + data)
        )

    header = pack_chunk(
        b"IHDR", struct.pack(">IIBB3x", greyscale.shape[1], greyscale.shape[0], 8, 2)
    )
    scanlines = np.pad(greyscale.repeat(3, axis=1), [(0, 0), (1, 0)]).tobytes()
    return (
        b"\x89PNG\r\n\x1a\n"
        + header
        + pack_chunk(b"IDAT", zlib.compress(scanlines))
        + pack_chunk(b"IEND", b"")
    )


def _make_png_image(seed: int, brightness_offset: int = 0) -> bytes:
    return _encode_png(
        thumbnail_pixels([make_thumbnail(seed, brightness_offset)])[0].repeat(2, axis=0)
    )


def test_fetch_url_returns_http_errors_as_status_codes_and_reads_full_body(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.selector == "/gone":
            raise HTTPError(request.full_url, 404, "Not Found", {}, None)
        response = io.BytesIO(
            bytes(30 << 20) if request.selector == "/large" else b"/ok"
        )
        response.status = 200
        return response

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.fetch_url("https://pichost.example/ok", 1) == (200, b"/ok")
    assert web.fetch_url("https://pichost.example/gone", 1) == (404, None)
    assert web.fetch_url("https://pichost.example/large", 1) == (200, bytes(30 << 20))
    with pytest.raises(OSError, match="cannot fetch"):
        web.fetch_url("no scheme", 1)
