import struct
import tracemalloc
import zlib

import numpy as np
import pytest

from tidemark.functions import png, raster


def _chunk(kind, data):
    return struct.pack(">I", len(data)) + kind + data + struct.pack(
        ">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else b if pb <= pc else c


def _encode_filtered(pixels, colour_type, kinds):
    """A PNG whose rows use the given filter types, filtered byte by byte."""
    h, w, bpp = pixels.shape
    raw = bytearray()
    prev = [0] * (w * bpp)
    for y in range(h):
        row = [int(v) for v in pixels[y].reshape(-1)]
        kind = kinds[y % len(kinds)]
        out = []
        for i, x in enumerate(row):
            a = row[i - bpp] if i >= bpp else 0
            b = prev[i]
            c = prev[i - bpp] if i >= bpp else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][kind]
            out.append((x - pred) % 256)
        raw += bytes([kind] + out)
        prev = row
    head = struct.pack(">IIBBBBB", w, h, 8, colour_type, 0, 0, 0)
    return (png.PNG_SIGNATURE + _chunk(b"IHDR", head) + _chunk(b"IDAT", zlib.compress(bytes(raw)))
            + _chunk(b"IEND", b""))


@pytest.mark.parametrize("colour_type,bpp", [(0, 1), (2, 3), (4, 2), (6, 4)])
@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4], [4, 2, 3]])
def test_decode_every_filter(colour_type, bpp, kinds):
    rng = np.random.default_rng(colour_type * 10 + len(kinds))
    pixels = rng.integers(0, 256, (7, 11, bpp), dtype=np.uint8)
    got, ctype = png.decode_png(_encode_filtered(pixels, colour_type, kinds))
    assert ctype == colour_type
    assert np.array_equal(got, pixels)


def test_round_trip_and_layouts():
    rng = np.random.default_rng(3)
    bgr = rng.integers(0, 256, (5, 9, 3), dtype=np.uint8)
    pix, ct = png.decode_png(png.encode_png(bgr.tobytes(), 5, 9, 3))
    assert np.array_equal(png.to_bgr(pix, ct), bgr)
    grey = rng.integers(0, 256, (1, 1, 1), dtype=np.uint8)
    pix, ct = png.decode_png(png.encode_png(grey.tobytes(), 1, 1, 1))
    assert ct == 0 and np.array_equal(pix, grey)
    # Grey with alpha: the grey value goes to every channel, alpha is dropped.
    ga = np.dstack([np.full((2, 2), 77, np.uint8), np.full((2, 2), 9, np.uint8)])
    pix, ct = png.decode_png(_encode_filtered(ga, 4, [0]))
    assert (png.to_bgr(pix, ct) == 77).all() and (png.to_grey(pix, ct) == 77).all()


def test_invalid_files_raise():
    good = png.encode_png(bytes(12), 2, 2, 3)
    # Made up for the test: empty, text, truncated and bit-flipped files.
    for bad in [b"", b"hello, a text note", good[:-5], good[:40],
                good[:20] + bytes([good[20] ^ 1]) + good[21:]]:
        with pytest.raises(png.PngError):
            png.decode_png(bad)


def test_luma_of_primaries():
    bgr = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255]]], np.uint8)
    assert png.luma(bgr).tolist() == [[29, 150, 76, 255]]


def test_blur_cases():
    z = np.zeros((5, 5, 1), np.uint8)
    z[1, 1] = 255
    assert raster.gaussian_blur5(z)[0, :, 0].tolist() == [64, 56, 32, 8, 0]
    z = np.zeros((9, 9, 1), np.uint8)
    z[4, 4] = 255
    k = np.array([1, 4, 6, 4, 1])
    assert np.array_equal(raster.gaussian_blur5(z)[2:7, 2:7, 0], np.outer(k, k))
    for shape in [(6, 7, 3), (1, 5, 3), (1, 1, 1), (2, 3, 3)]:
        c = np.full(shape, 200, np.uint8)
        assert (raster.gaussian_blur5(c) == 200).all()


def _blur_brute(img):
    h, w, ch = img.shape
    k = [1, 4, 6, 4, 1]

    def idx(i, n):
        if n == 1:
            return 0
        while i < 0 or i >= n:
            i = -i if i < 0 else 2 * (n - 1) - i
        return i
    out = np.zeros_like(img)
    for y in range(h):
        for x in range(w):
            for c in range(ch):
                s = sum(k[i] * k[j] * int(img[idx(y + i - 2, h), idx(x + j - 2, w), c])
                        for i in range(5) for j in range(5))
                out[y, x, c] = (s + 128) >> 8
    return out


def test_blur_matches_brute_force():
    rng = np.random.default_rng(5)
    for shape in [(3, 4, 3), (8, 6, 1), (2, 9, 3)]:
        img = rng.integers(0, 256, shape, dtype=np.uint8)
        assert np.array_equal(raster.gaussian_blur5(img), _blur_brute(img))


def _fast_brute(grey, t, ring):
    offsets, run = raster.FAST_RINGS[ring]
    r = max(max(abs(dx), abs(dy)) for dx, dy in offsets)
    h, w = grey.shape
    found = {}
    for y in range(r, h - r):
        for x in range(r, w - r):
            p = int(grey[y, x])
            d = [int(grey[y + dy, x + dx]) - p for dx, dy in offsets]
            best = -1
            for s in range(len(d)):
                arc = [d[(s + i) % len(d)] for i in range(run)]
                best = max(best, min(arc), min(-v for v in arc))
            if best - 1 >= t:
                found[(x, y)] = best - 1
    return found


@pytest.mark.parametrize("ring", ["9_16", "7_12", "5_8"])
def test_fast_matches_brute_force(ring):
    rng = np.random.default_rng(11)
    grey = (rng.integers(0, 4, (14, 17)) * 60).astype(np.uint8)
    xs, ys, scores = raster.fast_corners(grey, 10, ring)
    assert dict(zip(zip(xs.tolist(), ys.tolist()), scores.tolist())) == _fast_brute(grey, 10, ring)


def test_fast_hand_worked():
    z = np.zeros((9, 9), np.uint8)
    z[4, 4] = 255
    xs, ys, s = raster.fast_corners(z)
    assert (xs.tolist(), ys.tolist(), s.tolist()) == ([4], [4], [254])
    z = np.zeros((7, 7), np.uint8)
    z[3, 3] = 10
    assert len(raster.fast_corners(z)[0]) == 0
    z[3, 3] = 11
    xs, ys, s = raster.fast_corners(z)
    assert (xs.tolist(), ys.tolist(), s.tolist()) == ([3], [3], [10])
    assert len(raster.fast_corners(np.full((6, 6), 9, np.uint8))[0]) == 0
    assert len(raster.fast_corners(np.full((30, 30), 200, np.uint8))[0]) == 0


def test_suppression():
    z = np.zeros((7, 8), np.uint8)
    z[3, 3] = z[3, 4] = 255
    xs, ys, s = raster.fast_corners(z)
    assert len(xs) == 2
    assert not raster.suppress_non_maxima(7, 8, xs, ys, s).any()
    rng = np.random.default_rng(2)
    grey = (rng.integers(0, 3, (20, 20)) * 100).astype(np.uint8)
    xs, ys, s = raster.fast_corners(grey)
    keep = raster.suppress_non_maxima(20, 20, xs, ys, s)
    score = {(x, y): v for x, y, v in zip(xs, ys, s)}
    for x, y, v, k in zip(xs, ys, s, keep):
        beaten = all(v > score.get((x + dx, y + dy), 0)
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy)
        assert bool(k) == beaten


def test_draw_rings_only_touch_ring_pixels():
    img = np.zeros((9, 9, 3), np.uint8)
    out = raster.draw_rings(img, np.array([4]), np.array([4]))
    changed = {(int(x), int(y)) for y, x in zip(*np.nonzero(out.any(axis=2)))}
    assert changed == {(4 + dx, 4 + dy) for dx, dy in raster.FAST_RINGS["9_16"][0]}
    assert (out[out.any(axis=2)] == [255, 0, 0]).all()


def test_blur_in_bands_equals_blur_at_once():
    draw = np.random.default_rng(7)
    for shape in [(1, 1, 3), (3, 40, 3), (40, 3, 1), (57, 31, 3)]:
        image = draw.integers(0, 256, shape, np.uint8)
        for values in (1, 200, 1000):
            assert np.array_equal(raster.gaussian_blur5(image, values), _blur_brute(image))


def test_blur_memory_does_not_grow_with_height():
    def extra(height):
        image = np.zeros((height, 500, 3), np.uint8)
        tracemalloc.start()
        raster.gaussian_blur5(image)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak - image.nbytes  # the result is as large as the image

    assert extra(8000) < extra(2000) + (1 << 20)
