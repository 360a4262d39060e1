"""Words of a text and hashes of word windows, shared by the operators that read whole texts.

Texts arrive in Python tasks as UTF-8 bytes: splitting and counting bytes needs
no decoding, and text that is not valid UTF-8 cannot stop a job. A word is a run
of anything but ASCII white space, which is exactly what ``bytes.split()``
separates.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Lower-cases A-Z and leaves every other byte, so also all non-ASCII text, as it is.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_STEP = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(text: str) -> Column:
    """A text column as the bytes that Python tasks work on."""
    return F.col(text).cast("binary")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every window of size consecutive words; none if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= _STEP
        out ^= out >> np.uint64(29)
        out += hashes[i : i + n]
    return out
