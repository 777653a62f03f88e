"""Code point decoding and classification for batches of UTF-8 text."""

from collections.abc import Callable

import numpy as np


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's starting byte offset and code point. ``data`` must be valid UTF-8."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return np.flatnonzero((data & 0xC0) != 0x80), code_points


def classify_code_points(
    code_points: np.ndarray, classifier: Callable[[int], int]
) -> np.ndarray:
    """Map code points to class ids below 256, calling ``classifier`` once per distinct value."""
    lookup_table = np.zeros(int(code_points.max(initial=127)) + 1, np.uint8)
    unique_code_points = [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]
    lookup_table[unique_code_points] = [
        classifier(code_point) for code_point in unique_code_points
    ]
    return lookup_table[code_points]
