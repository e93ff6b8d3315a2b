"""The nearest image of each image against a comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from tidemark.functions import png
from tidemark.operators import lookalikes


def encoded(image):
    return png.encode_png(image.tobytes(), *image.shape)


def listing(spark, images):
    return spark.createDataFrame([(f"file:/photos/{name}", len(data), bytearray(data)) for name, data in images],
                                 "path string, length long, content binary")


def test_cells_weigh_pixels_by_area():
    draw = np.random.default_rng(4)
    image = draw.integers(0, 256, (5, 13, 3)).astype(np.uint8)
    fine = image.repeat(8, axis=0).repeat(8, axis=1).astype(float)  # every cell now holds whole pixels
    plain = fine.reshape(8, 5, 8, 13, 3).mean(axis=(1, 3)).ravel()
    assert np.allclose(lookalikes.cells(image), plain)
    assert (lookalikes.cells(image.repeat(3, axis=0).repeat(7, axis=1)) == lookalikes.cells(image)).all()


@pytest.mark.parametrize("centres, block", [(2, 3), (5, 2000)])
def test_nearest_equals_all_pairs(spark, centres, block):
    draw = np.random.default_rng(5)
    pixels = {f"{n:02}.png": draw.integers(0, 256, draw.integers(1, 20, 2).tolist() + [3]).astype(np.uint8) for n in range(24)}
    pixels |= {"copy.png": pixels["03.png"], "Large.png": pixels["03.png"].repeat(2, axis=0),
               "close.png": pixels["07.png"] // 2 * 2, "ä.png": pixels["09.png"]}
    files = [(name, encoded(image)) for name, image in pixels.items()]
    got = lookalikes.nearest_images(listing(spark, files + [files[0], ("notes.txt", b"no image")]), centres, block).collect()
    looks = {name: lookalikes.cells(image) for name, image in pixels.items()}
    assert len(got) == len(pixels)
    for row in got:
        others = [(np.sqrt(((looks[row.image_id] - look) ** 2).mean()), name)
                  for name, look in looks.items() if name != row.image_id]
        assert (row.difference, row.nearest_id) == min(others)


def test_lone_and_no_images(spark):
    one = [("a.png", encoded(np.zeros((2, 2, 3), np.uint8)))]
    assert [tuple(r) for r in lookalikes.nearest_images(listing(spark, one)).collect()] == [("a.png", None, None)]
    assert lookalikes.nearest_images(listing(spark, one).limit(0)).count() == 0


def test_nearly_equal_differences_are_compared_in_full(spark):
    large = np.full((800, 800, 3), 200, np.uint8)  # one level in one pixel changes a cell by 1/10,000
    images = {"a.png": large, "b.png": large.copy(), "c.png": large.copy()}
    images["b.png"][0, 0, 0] -= 2
    images["c.png"][0, 0, 0] += 1
    got = lookalikes.nearest_images(listing(spark, [(n, encoded(i)) for n, i in images.items()])).collect()
    assert {r.image_id: r.nearest_id for r in got} == {"a.png": "c.png", "b.png": "a.png", "c.png": "a.png"}


def test_images_are_compared_in_half_their_size(spark):
    look = np.zeros((1, 192))
    side = lambda name: pa.table({"image_id": [name], "brief": [look.astype(np.float32).tobytes()]})
    assert lookalikes._closest(side("a"), side("b")).to_pylist() == [{"image_id": "a", "difference": 0.0, "nearest_id": "b"}]
