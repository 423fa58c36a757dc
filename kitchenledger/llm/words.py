"""Words and byte ranges of many texts at once, as numpy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Bytes of text worked on at once; a longer single text is taken alone and whole.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``limit`` bytes each and at least one row."""
    return slices(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), limit)


def slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose ``sizes`` add up to about ``limit``, with at least one row each."""
    start, total = 0, 0
    for row, size in enumerate(sizes):
        if row > start and total + size > limit:
            yield start, row
            start, total = row, 0
        total += int(size)
    if len(sizes) > start:
        yield start, len(sizes)


def joined_bytes(texts: pa.Array, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by ``gap`` line breaks, and where each text begins."""
    values = pc.fill_null(texts, "").to_pylist()
    data = np.frombuffer(("\n" * gap).join([*values, ""]).encode(), np.uint8)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + gap
    return data, np.concatenate([[0], np.cumsum(sizes)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = [_powers(_FACTOR, SLICE_BYTES * 2), _powers(_INVERSE, SLICE_BYTES * 2)]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums and factors with which ``range_hashes`` hashes any range of ``data``."""
    up, down = _POWERS if len(data) < len(_POWERS[0]) else (_powers(_FACTOR, len(data) + 1), _powers(_INVERSE, len(data) + 1))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])]), down


def range_hashes(prefix: tuple[np.ndarray, np.ndarray], first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from ``first`` up to ``after``; equal ranges hash alike wherever they stand."""
    sums, down = prefix
    return mixed((sums[after] - sums[first]) * down[first])


def word_hashes(texts: pa.Array, longest: int | None = None) -> tuple[np.ndarray, ...]:
    """Hashes of the lower-case words of all texts, and where each text's words begin.

    A word is a run of ASCII letters, digits and any non-ASCII characters.  The
    last array has one entry more than there are texts.  A NULL has no words.  With
    ``longest``, hashes of only that many first bytes of each word come between the two.
    """
    data, begins = joined_bytes(pc.utf8_lower(texts))
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False))
    first, after = edges[::2], edges[1::2]  # every text ends in a line break, so runs are closed
    prefix, places = prefix_hashes(data), np.searchsorted(first, begins)
    if longest is None:
        return range_hashes(prefix, first, after), places
    return range_hashes(prefix, first, after), range_hashes(prefix, first, np.minimum(after, first + longest)), places


@lru_cache(2)
def character_classes(end: int = 0x110000) -> list[str]:
    r"""The letters, digits and white space before ``end`` of a tokenizer library, as ranges for a character class.

    Libraries follow different versions of Unicode, so ``\p{L}``, ``\p{N}`` and ``\s`` are
    looked up in the tokenizer library itself: it passes on only what a pattern matches.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, end)]))
    single = {bytes([b]): b for b in range(256)}
    classes = []
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        matcher = tiktoken.Encoding(name, pat_str=name + "+", mergeable_ranks=single, special_tokens={})
        points = np.unique(np.frombuffer(bytes(matcher.encode_ordinary(every)).decode().encode("utf-32-le"), "<u4"))
        runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
        classes.append("".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs))
    return classes
