"""Rearrange documents so that a model learns to fill in the middle of a text.

A document is cut twice at random word ends into prefix, middle and suffix, and written
with the middle last. Where the words of a text end is looked up in a learned index: the
ends are close to straight lines over their rank, so a few line segments predict each one
within a fixed error, and one stored byte for each end makes up the difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import NOT_SPACE, pieces, split

#: Marks before the three parts. A text that holds one of them stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Largest error of a predicted value; what is left fits in one signed byte.
ERROR = 127


class RankIndex:
    """Rising sequences of integers as line segments and small corrections.

    values: all sequences, one after the other; first: where each begins, with a final total.
    """

    def __init__(self, values: np.ndarray, first: np.ndarray) -> None:
        self._first = first
        self._residual = np.zeros(len(values), np.int8)
        low, high = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
        fitted: list[tuple[np.ndarray, ...]] = []
        while len(low):
            sizes = high - low + 1
            starts = np.cumsum(sizes) - sizes
            steps = np.arange(sizes.sum()) - np.repeat(starts, sizes)
            rank = steps + np.repeat(low, sizes)
            rise, run = values[high] - values[low], np.maximum(1, high - low)
            error = values[rank] - np.repeat(values[low], sizes) - steps * np.repeat(rise, sizes) // np.repeat(run, sizes)
            fits = np.maximum.reduceat(np.abs(error), starts) <= ERROR
            inside = np.repeat(fits, sizes)
            self._residual[rank[inside]] = error[inside]
            fitted.append((low[fits], values[low][fits], rise[fits], run[fits]))
            low, high = low[~fits], high[~fits]
            half = (low + high) // 2
            low, high = np.concatenate([low, half + 1]), np.concatenate([half, high])
        segments = [np.concatenate(parts) for parts in zip(*fitted)] if fitted else [np.zeros(0, np.int64)] * 4
        order = np.argsort(segments[0])
        self._low, self._value, self._rise, self._run = (part[order] for part in segments)

    @property
    def segments(self) -> int:
        return len(self._low)

    def __getitem__(self, at: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The values at the given ranks (from 0) of the given sequences."""
        place = self._first[at[0]] + at[1]
        segment = np.searchsorted(self._low, place, "right") - 1
        predicted = self._value[segment] + (place - self._low[segment]) * self._rise[segment] // self._run[segment]
        return predicted + self._residual[place]


def word_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text can be cut, from 0 to its length in bytes, and each text's first cut.

    A word belongs together with the white space before it; white space at the end of a text stands alone.
    """
    starts, ends, first = split(data, offsets, NOT_SPACE)
    words = np.diff(first)
    last = np.where(words > 0, ends[np.maximum(first[1:] - 1, 0)] if len(ends) else 0, offsets[:-1])
    cuts = np.concatenate([offsets[:-1], ends, offsets[1:][last < offsets[1:]]])
    owner = np.concatenate([np.arange(len(words)), np.repeat(np.arange(len(words)), words), np.flatnonzero(last < offsets[1:])])
    order = np.argsort(owner, kind="stable")
    return (cuts - offsets[owner])[order], np.r_[0, np.cumsum(np.bincount(owner, minlength=len(words)))]


def _rearrange(percent: int, percent_suffix_first: int):
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.frombuffer(bytes.fromhex("".join(batch.column(1).to_pylist())), ">u4").astype(np.int64).reshape(-1, 4)
            for row, end, data, offsets in pieces(batch.column(2)):
                raw, draw = data.tobytes(), draws[row:end]
                cuts, first = word_ends(data, offsets)
                n = np.diff(first) - 1
                texts = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                marked = np.array([any(m in text for m in marks) for text in texts], bool)
                plain = (n == 0) | marked | (draw[:, 2] % 100 >= percent)
                suffix_first = draw[:, 3] % 100 < percent_suffix_first
                ends, every = RankIndex(cuts, first), np.arange(len(n))
                ranks = np.sort(draw[:, :2] % (n + 1)[:, None])
                low, high = ends[every, ranks[:, 0]], ends[every, ranks[:, 1]]
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                prefix_chars = chars[offsets[:-1] + low] - chars[offsets[:-1]]
                middle_chars = chars[offsets[:-1] + high] - chars[offsets[:-1] + low]
                for i in np.flatnonzero(~plain):
                    parts = marks[0] + texts[i][: low[i]], marks[1] + texts[i][high[i] :], marks[2] + texts[i][low[i] : high[i]]
                    texts[i] = b"".join((parts[1], parts[0], parts[2]) if suffix_first[i] else parts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(n), pa.array(np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))),
                     pa.array(prefix_chars, mask=plain), pa.array(middle_chars, mask=plain), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])
    return run


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, percent_suffix_first: int = 80) -> DataFrame:
    """Each document cut into prefix, middle and suffix and put together with the middle last.

    Returns doc_id, n (words, see `word_ends`), form, prefix_chars, middle_chars and text. form: "psm" (prefix, suffix,
    middle), "spm" (suffix, prefix, middle) or "plain" (as it was). percent: how many documents are rearranged;
    percent_suffix_first: how many of those take the form "spm". Choices depend only on seed and doc_id.

    Texts without words or with one of the marks stay plain; a null text counts as empty. Rows with the same doc_id
    draw the same numbers, a null doc_id draws as an empty one, and columns other than doc_id and text are ignored.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    texts = documents.select(F.col("doc_id").cast("bigint"), F.substring(F.sha2(name, 256), 1, 32), F.col("text").cast("string"))
    return texts.mapInArrow(_rearrange(percent, percent_suffix_first), "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, text string")


def restored_text(text: Column, form: Column) -> Column:
    """The document from which `fill_in_middle` made a text of the given form."""
    part = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text))
