"""Helpers to read many texts at once as arrays of characters."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Characters handled at once.
BLOCK_CHARS = 1 << 20

#: Rows whose results are held at once, where results are much larger than the rows.
SLICE_ROWS = 500

SPACE, LETTER, DIGIT, SIGN = 0, 1, 2, 3


@functools.lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Whether each code point is white space, a letter, a digit or a sign; built once for each Python worker."""
    return np.fromiter((SPACE if c.isspace() else LETTER if c.isalpha() else DIGIT if c.isdigit() else SIGN
                        for c in map(chr, range(0x110000))), np.int8, 0x110000)


def blocks(texts: list[str]) -> Iterator[list[str]]:
    """Texts in blocks of about BLOCK_CHARS characters; a longer text is a block of its own."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spark's batches in slices of SLICE_ROWS rows."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.iloc[at:at + SLICE_ROWS]
