"""PNG encoding and decoding for small palette images."""

import struct
import zlib

import numpy as np

from staylens.session import register_pickle_by_value

register_pickle_by_value(__name__)

TRANSPARENT = 0

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_BITS_PER_PIXEL = 8
_PALETTE_COLOUR_TYPE = 3


def encode_png(pixels: np.ndarray, palette: np.ndarray) -> bytes:
    """Encode rows of palette indexes as a PNG, top row first. Index `TRANSPARENT` has alpha 0."""
    height, width = pixels.shape
    # Each scanline starts with a filter type byte; 0 means no filter.
    scanlines = np.pad(pixels.astype(np.uint8), ((0, 0), (1, 0)))
    chunks = {
        b"IHDR": struct.pack(
            ">IIBB3x", width, height, _BITS_PER_PIXEL, _PALETTE_COLOUR_TYPE
        ),
        b"PLTE": palette.astype(np.uint8).tobytes(),
        b"tRNS": b"\0",
        b"IDAT": zlib.compress(scanlines.tobytes()),
        b"IEND": b"",
    }
    return _SIGNATURE + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks.items()
    )


def decode_png(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode an image produced by `encode_png` into its pixels and palette."""
    chunks, offset = {}, len(_SIGNATURE)
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] = content[offset + 8 : offset + 8 + size]
        offset += size + 12
    width, height = struct.unpack_from(">II", chunks[b"IHDR"])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    return scanlines[:, 1:], np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
