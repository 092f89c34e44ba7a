"""PNG and SVG encoding for rendered maps."""

import base64
import struct
import zlib
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

import numpy as np
from pyspark.sql import DataFrame

from tiescape.operators.picture import CHANNELS, HEIGHT, WIDTH, background_value

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
LINE_HEIGHT = 24


def collect_pixels(runs: DataFrame, dark: bool) -> np.ndarray:
    """Collect pixel runs (at most one per pixel) to the driver and decode them to an RGB array."""
    table = runs.toArrow()
    run_starts = table["pixel_y"].to_numpy() * WIDTH + table["from_x"].to_numpy()
    lengths = table["to_x"].to_numpy() - table["from_x"].to_numpy()
    indices = np.repeat(run_starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )
    pixels = np.full((HEIGHT * WIDTH, 3), background_value(dark), np.uint8)
    pixels[indices] = np.column_stack([table[name] for name in CHANNELS]).repeat(
        lengths, axis=0
    )
    return pixels.reshape(HEIGHT, WIDTH, 3)


def _png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def to_png(pixels: np.ndarray) -> bytes:
    """Encode ``pixels`` as an 8-bit RGB PNG with unfiltered scanlines."""
    height, width, _ = pixels.shape
    scanlines = np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0)))
    return (
        PNG_SIGNATURE
        + _png_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
        + _png_chunk(b"IDAT", zlib.compress(scanlines.tobytes()))
        + _png_chunk(b"IEND", b"")
    )


def to_svg(png: bytes, legend: Sequence[tuple[str, str]], dark: bool) -> bytes:
    """Embed the PNG in an SVG with an editable text legend of (label, colour) entries."""
    height = max(HEIGHT, (len(legend) + 1) * LINE_HEIGHT)
    parts = [
        f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {WIDTH} {height}" '
        f'font-family="sans-serif" font-size="16" fill="{"white" if dark else "black"}">',
        f'<image href="data:image/png;base64,{base64.b64encode(png).decode()}"/>',
    ]
    for line_no, (label, colour) in enumerate(legend, 1):
        y = line_no * LINE_HEIGHT
        parts.append(
            f'<rect x="12" y="{y - 13}" width="28" height="14" fill={quoteattr(colour)}/>'
        )
        parts.append(f'<text x="48" y="{y}">{escape(label)}</text>')
    return "\n".join([*parts, "</svg>\n"]).encode()
