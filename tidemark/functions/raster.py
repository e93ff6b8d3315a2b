"""Per-image NumPy kernels: histogram, threshold, blur, noise and FAST corners.

Each takes and returns plain arrays for one image; the operators in
:mod:`tidemark.operators.images` and :mod:`tidemark.operators.keypoints` run them
inside Spark tasks, one image per row.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np

# The 5-tap binomial kernel that a 5x5 Gaussian with automatic sigma reduces to.
GAUSS5 = np.array([1, 4, 6, 4, 1], dtype=np.uint16)

# FAST rings as (dx, dy), in circular order, with the run of consecutive pixels each
# needs: 16 pixels at radius 3 (9 needed), 12 at radius 2 (7) and 8 at radius 1 (5).
FAST_RINGS = {
    "9_16": ([(0, 3), (1, 3), (2, 2), (3, 1), (3, 0), (3, -1), (2, -2), (1, -3), (0, -3),
              (-1, -3), (-2, -2), (-3, -1), (-3, 0), (-3, 1), (-2, 2), (-1, 3)], 9),
    "7_12": ([(0, 2), (1, 2), (2, 1), (2, 0), (2, -1), (1, -2), (0, -2), (-1, -2), (-2, -1),
              (-2, 0), (-2, 1), (-1, 2)], 7),
    "5_8": ([(0, 1), (1, 1), (1, 0), (1, -1), (0, -1), (-1, -1), (-1, 0), (-1, 1)], 5),
}


def histogram(grey: np.ndarray) -> np.ndarray:
    """Pixel count at each of the 256 grey levels, as int64."""
    return np.bincount(grey.ravel(), minlength=256).astype(np.int64)


def binarise(grey: np.ndarray, threshold: int) -> np.ndarray:
    """255 where the grey value is above ``threshold``, else 0."""
    return np.where(grey > threshold, 255, 0).astype(np.uint8)


def _reflect_index(n: int, pad: int) -> np.ndarray:
    """Indices -pad..n+pad-1 reflected without repeating the edge (c b | a b c)."""
    idx = np.arange(-pad, n + pad)
    if n == 1:
        return np.zeros_like(idx)
    period = 2 * (n - 1)
    idx = np.mod(idx, period)
    return np.where(idx >= n, period - idx, idx)


def gaussian_blur5(pixels: np.ndarray, band_values: int = 1 << 20) -> np.ndarray:
    """5x5 binomial blur of each channel, rounded once: (sum + 128) >> 8.

    ``pixels`` is (height, width, channels) uint8; borders reflect without repeating
    the edge pixel, repeatedly for tiny images.  Rows are blurred in bands of about
    ``band_values`` values, each with the two rows above and below, so that no more
    memory is needed for a higher image than its own pixels and the result's.
    """
    h, w = pixels.shape[:2]
    rows, columns = _reflect_index(h, 2), _reflect_index(w, 2)
    band = max(1, band_values // max(1, w * pixels.shape[2]))
    out = np.empty(pixels.shape, np.uint8)
    for top in range(0, h, band):
        n = min(band, h - top)
        # The weights add up to 256, so sums fit in 16 bits.
        source = pixels[rows[top:top + n + 4]].astype(np.uint16)
        vertical = sum(k * source[i:i + n] for i, k in enumerate(GAUSS5))[:, columns]
        out[top:top + n] = (sum(k * vertical[:, j:j + w] for j, k in enumerate(GAUSS5)) + np.uint16(128)) >> 8
    return out


def noise_places(seed: int | str, name: str, draws: int, height: int, width: int) -> np.ndarray:
    """Places ``y * width + x`` of seeded draws, repeats included, as integers.

    The same draws as :func:`tidemark.operators.images.noise_draws`: y and x come from the
    first 32 bits of MD5 digests.
    """
    def axis(letter: str, size: int) -> np.ndarray:
        digests = b"".join(hashlib.md5(f"{seed}:{name}:{i}:{letter}".encode(), usedforsecurity=False).digest()
                           for i in range(draws))
        return np.frombuffer(digests, ">u4")[::4].astype(np.int64) % size

    return axis("y", height) * width + axis("x", width)


def clear_places(image: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A copy of a one-channel image with the pixels at ``y * width + x`` set to 0."""
    out = image.copy()
    out.ravel()[places] = 0
    return out


def lower_median(counts: np.ndarray) -> int:
    """The smallest grey level at or below which at least half of the pixels lie."""
    running = np.cumsum(counts)
    return int(np.searchsorted(2 * running, running[-1]))


def fast_corners(grey: np.ndarray, threshold: int = 10, ring: str = "9_16",
                 band_pixels: int = 1 << 18
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """FAST segment-test corners as ``(xs, ys, scores)``.

    A pixel is a corner when some run of consecutive ring pixels, wrapping around,
    is entirely brighter than p + threshold or entirely darker than p - threshold.
    Its score is the largest threshold at which it still is one: over all runs, the
    largest smallest absolute difference, minus 1.  Large photos are tested in bands
    of rows of about ``band_pixels``, which bounds the memory.
    """
    offsets, _ = FAST_RINGS[ring]
    border = 2 * max(max(abs(dx), abs(dy)) for dx, dy in offsets)
    rows = max(1, band_pixels // max(1, grey.shape[1]))
    found = []
    for top in range(0, max(1, grey.shape[0] - border), rows):
        xs, ys, scores = _segment_test(grey[top:top + rows + border], threshold, ring)
        found.append((xs, ys + np.int32(top), scores))
    return tuple(np.concatenate(part) for part in zip(*found))


def _segment_test(grey: np.ndarray, threshold: int, ring: str
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`fast_corners` of one band of rows."""
    offsets, run = FAST_RINGS[ring]
    radius = max(max(abs(dx), abs(dy)) for dx, dy in offsets)
    h, w = grey.shape
    empty = np.zeros(0, dtype=np.int32)
    if h < 2 * radius + 1 or w < 2 * radius + 1:
        return empty, empty, empty
    g = grey.astype(np.int16)
    centre = g[radius:h - radius, radius:w - radius]
    diffs = np.stack([g[radius + dy:h - radius + dy, radius + dx:w - radius + dx] - centre
                      for dx, dy in offsets])
    n = len(offsets)
    wrapped = np.concatenate([diffs, diffs[:run - 1]])
    best = np.full(centre.shape, -1, dtype=np.int16)
    for sign in (1, -1):
        signed = sign * wrapped
        for start in range(n):
            best = np.maximum(best, signed[start:start + run].min(axis=0))
    score = best - 1
    ys, xs = np.nonzero(score >= threshold)
    return ((xs + radius).astype(np.int32), (ys + radius).astype(np.int32),
            score[ys, xs].astype(np.int32))


def suppress_non_maxima(h: int, w: int, xs: np.ndarray, ys: np.ndarray,
                        scores: np.ndarray) -> np.ndarray:
    """Boolean mask of corners whose score beats all 8 neighbours strictly.

    Neighbours that are not corners count 0, so two adjacent equal corners remove
    each other.
    """
    if len(xs) == 0:
        return np.zeros(0, dtype=bool)
    grid = np.zeros((h + 2, w + 2), dtype=np.int32)
    grid[ys + 1, xs + 1] = scores
    keep = np.ones(len(xs), dtype=bool)
    for dy in (-1, 0, 1):
        for dx in (-1, 0, 1):
            if dx or dy:
                keep &= scores > grid[ys + 1 + dy, xs + 1 + dx]
    return keep


def draw_rings(bgr: np.ndarray, xs: np.ndarray, ys: np.ndarray, ring: str = "9_16",
               colour=(255, 0, 0)) -> np.ndarray:
    """A copy of a colour image with the ring pixels around each point set to ``colour``."""
    out = bgr.copy()
    if len(xs) == 0:
        return out
    offsets, _ = FAST_RINGS[ring]
    h, w = out.shape[:2]
    for dx, dy in offsets:
        px, py = xs + dx, ys + dy
        inside = (px >= 0) & (px < w) & (py >= 0) & (py < h)
        out[py[inside], px[inside]] = colour
    return out


def split_level(counts: np.ndarray) -> int | None:
    """The level that best splits a grey histogram into dark (at most it) and light.

    Maximises n0 * n1 * (m0 - m1)**2 over the groups' pixel counts n and means m; ties
    go to the lowest level.  None when all pixels have one value.  Exact integers, as
    rounding could decide a tie.
    """
    counts = [int(c) for c in counts]
    pixels, total = sum(counts), sum(level * c for level, c in enumerate(counts))
    best, found = Fraction(0), None
    dark = dark_total = 0
    for level, count in enumerate(counts[:-1]):
        dark, dark_total = dark + count, dark_total + level * count
        if count and dark < pixels:  # an empty level splits as the one before it
            light = pixels - dark
            spread = Fraction((dark_total * light - (total - dark_total) * dark) ** 2, dark * light)
            if spread > best:
                best, found = spread, level
    return found


def largest_region(mask: np.ndarray) -> dict:
    """Area, bounding box and centre of the largest set of True pixels that touch.

    Pixels touch at sides and corners.  Of equally large sets the one met first counts,
    row by row from the top left.  ``mask`` must hold a True pixel.
    """
    height, width = mask.shape
    # Horizontal runs, numbered in reading order.  Two blank columns keep rows apart.
    padded = np.zeros((height, width + 2), np.int8)
    padded[:, 1:-1] = mask
    steps = np.diff(padded.ravel(), prepend=0)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) - 1
    # The runs of the next row that each run touches are consecutive.
    below = width + 2
    first = np.searchsorted(ends, starts + below - 1)
    touching = np.maximum(np.searchsorted(starts, ends + below + 1, side="right") - first, 0)
    upper = np.repeat(np.arange(len(starts)), touching)
    lower = np.arange(len(upper)) + np.repeat(first - np.cumsum(touching) + touching, touching)
    label = np.arange(len(starts))
    while (label[upper] != label[lower]).any():
        low = np.minimum(label[upper], label[lower])
        np.minimum.at(label, label[upper], low)
        np.minimum.at(label, label[lower], low)
        while (label[label] != label).any():
            label = label[label]
    lengths = ends - starts + 1
    sizes = np.bincount(label, lengths)
    mine = label == sizes.argmax()
    y, left = np.divmod(starts[mine], below)
    left, lengths = left - 1, lengths[mine]
    right, area = left + lengths - 1, int(lengths.sum())
    return {"area": area, "x_min": int(left.min()), "x_max": int(right.max()),
            "y_min": int(y.min()), "y_max": int(y.max()),
            "x_center": int(((left + right) * lengths).sum()) / 2 / area,
            "y_center": int((y * lengths).sum()) / area}
