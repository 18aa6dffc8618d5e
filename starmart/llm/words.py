"""Words of Arrow text columns as numpy arrays: splitting and hashing without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
PIECE_BYTES = 1 << 19

#: Word bytes when only ASCII white space separates words.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: Word bytes when everything in ASCII but letters and digits separates words.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: Byte values with A-Z in lower case.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def pieces(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts; null counts as empty.

    Yields the first and the end row, the run's UTF-8 bytes, and the texts' offsets in them.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in `data`, and the index of each text's first word (with a final total)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each stretch, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mix)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base(seed: int) -> int:
    return int(mix(np.array([seed + 1], np.uint64))[0]) | 1


def _powers(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    base = _base(seed)
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


class Spans:
    """Hashes of any stretch of a sequence in constant time, from running sums of a polynomial."""

    def __init__(self, values: np.ndarray, seed: int = 0) -> None:
        power, self._inverse = _powers(len(values) + 1, seed)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * power[: len(values)], out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the stretches [start, end); equal stretches have equal hashes."""
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(sums + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingles(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends, in words, of each text's runs of `size` words, and each text's first run.

    A text of fewer words has its whole sequence as its only run; one without words has none.
    """
    starts = np.arange(first[-1])
    text_ends = np.repeat(first[1:], np.diff(first))
    text_starts = np.repeat(first[:-1], np.diff(first))
    keep = (starts + size <= text_ends) | (starts == text_starts)
    starts, ends = starts[keep], np.minimum(starts + size, text_ends)[keep]
    return starts, ends, np.searchsorted(starts, first)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `size` words, and each text's first run."""
    starts, ends, first = split(data, offsets, word_bytes)
    words = Spans(LOWER[data] if lower else data).hash(starts, ends)
    run_starts, run_ends, first_run = shingles(first, size)
    return Spans(words).hash(run_starts, run_ends), first_run
