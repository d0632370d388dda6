"""Image URL detection and perceptual hashing of downloaded thumbnails."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.basics import first_matching_rule
from claimloom.functions.text import WHITE_SPACE

# Thumbnails use the binary PGM format: this header, then one byte per pixel in row-major order.
THUMBNAIL_HEADER = b"P5\n32 32\n255\n"
THUMBNAIL_SIDE = 32
THUMBNAIL_BYTES = len(THUMBNAIL_HEADER) + THUMBNAIL_SIDE**2

# Luma weights in BGR order (ITU-R BT.601).
_LUMA = (0.114, 0.587, 0.299)
_FREQUENCIES = 8
# Prevents floating-point noise from setting hash bits for uniform images.
_MEDIAN_MARGIN = 1e-6

_URL_DELIMITERS = rf'{WHITE_SPACE}()\[\]"'
_TRAILING_PUNCTUATION = ".,!?*~`"
_URL = rf"(?i)https?://[^{_URL_DELIMITERS}]*[^{_URL_DELIMITERS}{_TRAILING_PUNCTUATION}]"


@dataclass(frozen=True)
class ImageHosts:
    """Image hostnames by category: forum-native, third-party and gallery."""

    native: tuple[str, ...] = ("img.forum.example",)
    hosted: tuple[str, ...] = ("pichost.example", "i.pichost.example")
    gallery: tuple[str, ...] = ("forum.example",)


def contains_host(text: Column, hosts: ImageHosts) -> Column:
    """Check whether the text may contain an image URL: a cheap prefilter, no false negatives."""
    host_regex = "|".join(map(re.escape, [*hosts.native, *hosts.hosted]))
    gallery_regex = "|".join(map(re.escape, hosts.gallery))
    return text.contains("://") & text.rlike(
        f"(?iu)://(?:{host_regex}|(?:{gallery_regex})/gallery/)"
    )


def extract_urls(text: Column) -> Column:
    """Extract all URLs from the text as written, excluding trailing punctuation."""
    return F.regexp_extract_all(text, F.lit(_URL), 0)


def host_class(url: Column, hosts: ImageHosts) -> Column:
    """Classify an image URL as ``native``, ``hosted`` or ``gallery``; other URLs give null."""
    host = F.lower(F.regexp_extract(url, "//([^/?#]*)", 1))

    def matches_host(hostnames: tuple[str, ...]) -> Column:
        return host.isin([name.lower() for name in hostnames])

    return first_matching_rule(
        {
            "native": matches_host(hosts.native),
            "hosted": matches_host(hosts.hosted),
            "gallery": matches_host(hosts.gallery)
            & url.rlike("^[^/]*//[^/?#]*/gallery/"),
        }
    )


def is_thumbnail(content: Column) -> Column:
    """Check that the bytes have the header and length of a thumbnail. Never returns null."""
    header = F.substring(content, 1, len(THUMBNAIL_HEADER))
    is_valid = (F.length(content) == THUMBNAIL_BYTES) & (
        header == F.lit(THUMBNAIL_HEADER)
    )
    return content.isNotNull() & is_valid


def _band_means(pixels: np.ndarray) -> np.ndarray:
    """Average the pixel rows into ``THUMBNAIL_SIDE`` bands, repeating rows if there are too few."""
    starts = np.arange(THUMBNAIL_SIDE) * len(pixels) // THUMBNAIL_SIDE
    heights = np.diff(starts, append=len(pixels)).clip(min=1)
    return np.add.reduceat(pixels, starts, dtype=float) / heights[:, None, None]


def _encode_thumbnail(image: dict) -> bytes | None:
    if not image["data"]:
        return None
    shape = (image["height"], image["width"], image["nChannels"])
    pixels = np.frombuffer(image["data"], np.uint8).reshape(shape)
    resized = _band_means(_band_means(pixels).swapaxes(0, 1)).swapaxes(0, 1)
    greyscale = resized[..., :3] @ _LUMA if image["nChannels"] > 1 else resized
    return THUMBNAIL_HEADER + np.rint(greyscale).astype(np.uint8).tobytes()


def to_thumbnail(image: Column) -> Column:
    """Convert an image from Spark's image source to a thumbnail, or null if decoding failed."""

    def encode_batch(images: pa.Array) -> pa.Array:
        return pa.array([_encode_thumbnail(img.as_py()) for img in images], pa.binary())

    return F.arrow_udf(encode_batch, "binary")(image)


def thumbnail_pixels(contents: list[bytes | None]) -> np.ndarray:
    """Decode each thumbnail into a square greyscale matrix; ``None`` decodes as all black."""
    blank = bytes(THUMBNAIL_BYTES)
    buffer = b"".join(content or blank for content in contents)
    rows = np.frombuffer(buffer, np.uint8).reshape(-1, THUMBNAIL_BYTES)
    return rows[:, len(THUMBNAIL_HEADER) :].reshape(-1, THUMBNAIL_SIDE, THUMBNAIL_SIDE)


def _hash_thumbnails(contents: pa.Array) -> pa.Array:
    pixels = thumbnail_pixels(contents.to_pylist())
    phases = np.outer(np.arange(_FREQUENCIES), 2 * np.arange(THUMBNAIL_SIDE) + 1)
    basis = np.cos(np.pi * phases / (2 * THUMBNAIL_SIDE))
    coefficients = (basis @ pixels @ basis.T).reshape(-1, _FREQUENCIES**2)
    bits = (
        coefficients - np.median(coefficients, axis=1, keepdims=True) > _MEDIAN_MARGIN
    )
    hashes = np.packbits(bits, axis=1).view(">i8").ravel().astype(np.int64)
    return pa.array(hashes, mask=contents.is_null().to_numpy(zero_copy_only=False))


def perceptual_hash(content: Column) -> Column:
    """Compute a 64-bit perceptual hash, or null if the content is not a valid thumbnail.

    Each bit records whether a low-frequency DCT coefficient is above the median. Rescaled or
    recompressed copies of an image differ in only a few bits.
    """
    return F.arrow_udf(_hash_thumbnails, "long")(F.when(is_thumbnail(content), content))


def hash_to_hex(hash_col: Column | str) -> Column:
    """Format a 64-bit hash as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(hash_col)), 16, "0")
