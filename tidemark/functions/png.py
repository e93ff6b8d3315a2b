"""PNG decoding and encoding with zlib and NumPy, for use inside Spark tasks.

Decoding accepts complete, valid 8-bit PNG files: grey, grey with alpha, RGB and RGBA,
plain or Adam7-interlaced.  Anything else, including truncated
files, bad checksums and trailing garbage inside the image data, raises
:class:`PngError` with a short reason, so callers can report the file instead of
failing.  Encoding writes a lossless 8-bit grey or RGB file.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel of each accepted PNG colour type: grey, RGB, grey+alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}

# Adam7 passes as (x start, y start, x step, y step).
_ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4),
          (1, 0, 2, 2), (0, 1, 1, 2)]


class PngError(ValueError):
    """The bytes are not a complete, valid 8-bit PNG file."""


def _chunks(buf: bytes):
    if not buf.startswith(PNG_SIGNATURE):
        raise PngError("not a PNG signature")
    pos = len(PNG_SIGNATURE)
    end = len(buf)
    while True:
        if pos + 8 > end:
            raise PngError("truncated chunk header")
        length, ctype = struct.unpack(">I4s", buf[pos:pos + 8])
        if pos + 12 + length > end:
            raise PngError("truncated chunk")
        data = buf[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", buf[pos + 8 + length:pos + 12 + length])
        if zlib.crc32(ctype + data) & 0xFFFFFFFF != crc:
            raise PngError("chunk checksum mismatch")
        yield ctype, data
        pos += 12 + length
        if ctype == b"IEND":
            return


def _unfilter(raw: np.ndarray, height: int, width: int, bpp: int) -> np.ndarray:
    """Undo PNG row filters; returns (height, width, bpp) uint8.

    Sub, Average and Paeth depend on the reconstructed pixel to the left, so pixels
    are reconstructed one anti-diagonal at a time: every pixel of a diagonal depends
    only on earlier diagonals, and each step is one vectorised NumPy operation.
    Images filtered only with None, Sub and Up take a row-wise fast path.
    """
    rows = raw.reshape(height, width * bpp + 1)
    kinds = rows[:, 0]
    if kinds.max(initial=0) > 4:
        raise PngError("unknown filter type")
    filt = rows[:, 1:].reshape(height, width, bpp)
    if np.all(kinds <= 2):
        out = np.empty((height, width, bpp), dtype=np.uint8)
        prev = np.zeros((width, bpp), dtype=np.uint8)
        for y in range(height):
            kind = kinds[y]
            if kind == 0:
                cur = filt[y]
            elif kind == 1:
                cur = (np.cumsum(filt[y], axis=0, dtype=np.int64) & 255).astype(np.uint8)
            else:
                cur = filt[y] + prev
            out[y] = cur
            prev = cur
        return out
    # Row d + 2 of ``rec`` is anti-diagonal d, by the image's shorter side, so that it and the
    # pixels it depends on are plain slices.  The rows and the column before it stay zero.
    ys, xs = np.arange(height)[:, None], np.arange(width)
    by_row = height <= width
    side = ys if by_row else xs
    short, long = sorted((height, width))
    delta = np.zeros((height + width - 1, short, bpp), dtype=np.int16)
    delta[ys + xs, side] = filt
    kind = np.zeros((height + width - 1, short, 1), dtype=np.uint8)
    kind[ys + xs, side, 0] = kinds[:, None]
    rec = np.zeros((height + width + 1, short + 1, bpp), dtype=np.int16)
    for d in range(height + width - 1):
        first, end = max(0, d - long + 1), min(short, d + 1)
        a, b, c = rec[d + 1, first + 1:end + 1], rec[d + 1, first:end], rec[d, first:end]
        if not by_row:
            a, b = b, a
        to_a, to_b = b - c, a - c
        pa, pb, pc = np.abs(to_a), np.abs(to_b), np.abs(to_a + to_b)
        paeth = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
        pred = np.choose(kind[d, first:end], (0, a, b, (a + b) >> 1, paeth), mode="clip")
        rec[d + 2, first + 1:end + 1] = (delta[d, first:end] + pred) & 255
    return rec[ys + xs + 2, side + 1].astype(np.uint8)


def decode_png(buf: bytes) -> tuple[np.ndarray, int]:
    """Decode PNG bytes to ``(pixels, colour_type)``.

    ``pixels`` is (height, width, samples) uint8 in the file's sample order.
    """
    ihdr = None
    idat = []
    seen_end = False
    for ctype, data in _chunks(buf):
        if ihdr is None:
            if ctype != b"IHDR" or len(data) != 13:
                raise PngError("first chunk is not a header")
            ihdr = struct.unpack(">IIBBBBB", data)
        elif ctype == b"IDAT":
            idat.append(data)
        elif ctype == b"IEND":
            seen_end = True
    if ihdr is None or not seen_end:
        raise PngError("missing header or end chunk")
    width, height, depth, ctype_, comp, filt, interlace = ihdr
    if width == 0 or height == 0 or width > 2**31 - 1 or height > 2**31 - 1:
        raise PngError("bad dimensions")
    if depth != 8 or ctype_ not in _CHANNELS or comp != 0 or filt != 0 or interlace > 1:
        raise PngError("unsupported PNG layout")
    if not idat:
        raise PngError("no image data")
    bpp = _CHANNELS[ctype_]
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError("corrupt image data") from exc
    if not inflater.eof:
        raise PngError("truncated image data")
    raw_arr = np.frombuffer(raw, dtype=np.uint8)
    if interlace == 0:
        if raw_arr.size != height * (width * bpp + 1):
            raise PngError("image data has the wrong length")
        pixels = _unfilter(raw_arr, height, width, bpp)
    else:
        pixels = np.zeros((height, width, bpp), dtype=np.uint8)
        pos = 0
        for x0, y0, dx, dy in _ADAM7:
            pw = (width - x0 + dx - 1) // dx if width > x0 else 0
            ph = (height - y0 + dy - 1) // dy if height > y0 else 0
            if pw == 0 or ph == 0:
                continue
            size = ph * (pw * bpp + 1)
            if pos + size > raw_arr.size:
                raise PngError("image data has the wrong length")
            pixels[y0::dy, x0::dx] = _unfilter(raw_arr[pos:pos + size], ph, pw, bpp)
            pos += size
        if pos != raw_arr.size:
            raise PngError("image data has the wrong length")
    return pixels, ctype_


def to_bgr(pixels: np.ndarray, colour_type: int) -> np.ndarray:
    """(height, width, 3) uint8 in blue, green, red order; grey is copied, alpha dropped."""
    if colour_type in (0, 4):
        grey = pixels[:, :, 0]
        return np.repeat(grey[:, :, None], 3, axis=2)
    return np.ascontiguousarray(pixels[:, :, 2::-1])


def luma(bgr: np.ndarray) -> np.ndarray:
    """Integer BT.601 grey level: (3735 B + 19235 G + 9798 R + 16384) >> 15."""
    b = bgr[:, :, 0].astype(np.int32)
    g = bgr[:, :, 1].astype(np.int32)
    r = bgr[:, :, 2].astype(np.int32)
    return ((3735 * b + 19235 * g + 9798 * r + 16384) >> 15).astype(np.uint8)


def to_grey(pixels: np.ndarray, colour_type: int) -> np.ndarray:
    """(height, width) uint8: grey files keep their values, colour files take :func:`luma`."""
    if colour_type in (0, 4):
        return np.ascontiguousarray(pixels[:, :, 0])
    return luma(to_bgr(pixels, colour_type))


def _chunk(ctype: bytes, data: bytes) -> bytes:
    return (struct.pack(">I", len(data)) + ctype + data
            + struct.pack(">I", zlib.crc32(ctype + data) & 0xFFFFFFFF))


def encode_png(data: bytes, height: int, width: int, n_channels: int) -> bytes:
    """Lossless PNG of row-major pixels: 1 channel grey, 3 channels blue-green-red."""
    arr = np.frombuffer(data, dtype=np.uint8).reshape(height, width, n_channels)
    if n_channels == 3:
        arr = arr[:, :, ::-1]
        colour_type = 2
    elif n_channels == 1:
        colour_type = 0
    else:
        raise ValueError("only 1 or 3 channels can be encoded")
    rows = np.empty((height, width * n_channels + 1), dtype=np.uint8)
    rows[:, 0] = 0
    rows[:, 1:] = arr.reshape(height, width * n_channels)
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    return (PNG_SIGNATURE + _chunk(b"IHDR", header)
            + _chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + _chunk(b"IEND", b""))
