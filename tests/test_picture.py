import struct
import zlib

import numpy as np
import pytest

from tests.brute_force import create_df
from tiescape.operators.picture import HEIGHT, WIDTH, render_pixel_runs
from tiescape.queries.maps import map_picture
from tiescape.sources.images import collect_pixels, to_png


@pytest.mark.parametrize(("dark", "ground"), [(False, 255), (True, 0)])
def test_rendering_matches_per_pixel_reference(spark, dark, ground):
    points = create_df(
        spark,
        x=[0.0, 1480.0, 370.0, 370.0, 375.5, 900.0],
        y=[0.0, 1080.0, 540.0, 540.0, 540.0, 100.0],
        colour=["#ff0000", None, "#0000ff", "#0000ff", "#00ff00", "#ff0000"],
        size=[144.0**2, 7.2**2, 14.4**2, 14.4**2, 7.2**2, 0.0],
        alpha=[0.6] * 6,
    )
    discs = [
        (60, 1140, 100, (255, 0, 0)),
        (1540, 60, 5, (192, 192, 192)),
        *[(430, 600, 10, (0, 0, 255))] * 2,
        (435, 600, 5, (0, 255, 0)),
    ]
    rows, columns = np.indices((HEIGHT, WIDTH, 1))[:2]
    masks = [
        (columns - x) ** 2 + (rows - y) ** 2 <= radius**2 for x, y, radius, _ in discs
    ]
    mean_colour = sum(mask * disc[-1] for mask, disc in zip(masks, discs)) / np.maximum(
        sum(masks), 1
    )
    transparency = 0.4 ** sum(masks)
    actual = collect_pixels(render_pixel_runs(points, dark), dark)
    assert (
        np.abs(
            actual - (transparency * ground + (1 - transparency) * mean_colour)
        ).max()
        <= 0.5 + 1e-9
    )


def test_pixel_runs_do_not_overlap_on_malformed_input(spark, awkward_tables):
    runs = map_picture(spark, awkward_tables).collect()
    pixels = [(row.pixel_y, x) for row in runs for x in range(row.from_x, row.to_x)]
    assert len(pixels) == len(set(pixels)) > 0


def test_png_encodes_dimensions_and_pixels():
    pixels = np.arange(18, dtype=np.uint8).reshape(2, 3, 3)
    png = to_png(pixels)
    assert struct.unpack(">II", png[16:24]) == (3, 2)
    scanlines = zlib.decompress(png[png.index(b"IDAT") + 4 :])
    assert scanlines == bytes([0, *range(9), 0, *range(9, 18)])
