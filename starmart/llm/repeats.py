"""Remove passages that repeat text of earlier documents.

A window is `size` consecutive words of one document. A word goes when a window
over it also starts in a document with a smaller doc_id. Shuffling every window
of a corpus would move many times its size, so a count-min sketch comes first:

1. Each window is counted under an anchor, the least hash of the short word runs
   inside it. Equal windows share their anchor, so the count of an anchor's cell
   never falls below a window's count, and neighbouring windows mostly share one,
   which makes the sketch about a twentieth of the text's words long. Tasks sum their
   own sparse sketches; Spark merges them cell by cell, so no machine holds a whole one.
2. Only windows whose cell was counted twice or more are grouped exactly, under a
   128-bit hash. None is lost; those counted too high drop out here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import NOT_SPACE, Spans, mix, pieces, shingles, split

#: Words in the runs from which a window's anchor is chosen.
ANCHOR_WORDS = 8


def _windows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, Spans]:
    """Of all windows: the first word, the text's row, and the anchor; and the words' hashes."""
    starts, ends, first = split(data, offsets, NOT_SPACE)
    words = Spans(Spans(data).hash(starts, ends))
    begins, stops, first_run = shingles(first, size)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first_run))
    whole = stops - begins == size
    begins, rows = begins[whole], rows[whole]
    short = min(ANCHOR_WORDS, size)
    runs = np.arange(max(0, first[-1] - short + 1))
    least = words.hash(runs, runs + short)
    width, span = 1, size - short + 1
    while width < span:  # the least of `width` neighbours, doubled until it spans a window
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    return begins, rows, least[begins], words


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, _, data, offsets in pieces(batch.column(1)):
                _, rows, anchors, _ = _windows(data, offsets, size)
                new = np.ones(len(rows), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(ids[row + rows[new]]), pa.array(anchors[new].view(np.int64))], ["doc_id", "cell"])
    return run


def _candidates(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids, cells = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for row, end, data, offsets in pieces(batch.column(1)):
                _, rows, anchors, words = found = _windows(data, offsets, size)
                held = cells.slice(row, end - row)
                owner = np.repeat(np.arange(end - row), held.value_lengths().fill_null(0).to_numpy())
                of_text = lambda cell, text: mix(cell ^ mix(text.astype(np.uint64)))
                hit = np.isin(of_text(anchors, rows), of_text(held.flatten().to_numpy().view(np.uint64), owner))
                begins, rows = found[0][hit], rows[hit]
                starts, ends, first = split(data, offsets, NOT_SPACE)
                other = Spans(Spans(data, 1).hash(starts, ends), 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(words.hash(begins, begins + size).view(np.int64)), pa.array(other.hash(begins, begins + size).view(np.int64)),
                    pa.array(ids[row + rows]), pa.array(begins - first[rows])], ["h1", "h2", "doc_id", "start"])
    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                counts.append(len(words))
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + size, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])
    return run


def remove_repeats(documents: DataFrame, size: int = 50) -> DataFrame:
    """Each document without the passages that an earlier document holds.

    Reads doc_id and text; other columns are ignored. Returns doc_id, n_words, n_removed
    and kept, the words left over, joined by one space. Words are what stands between ASCII
    white space, letter case and marks included. A null or empty text has no words; one of
    fewer than `size` words stays whole. Rows that share a doc_id count as one document:
    what only they share stays. A null doc_id equals no other and its row stays whole.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    known = texts.where("doc_id is not null")
    anchors = known.mapInArrow(_sketch(size), "doc_id bigint, cell bigint")
    repeated = anchors.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    marked = anchors.join(repeated, "cell").groupBy("doc_id").agg(F.collect_set("cell").alias("cells"))
    # A left join, like the last one, so that both read the same shuffled texts; texts without repeated cells are skipped in the task.
    windows = texts.join(marked, "doc_id", "left").mapInArrow(_candidates(size), "h1 bigint, h2 bigint, doc_id bigint, start bigint")
    equal = Window.partitionBy("h1", "h2").orderBy("doc_id")
    covered = (windows.withColumn("first", F.first("doc_id").over(equal)).where("doc_id > first")
               .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))
    return texts.join(covered, "doc_id", "left").mapInArrow(_remove(size), "doc_id bigint, n_words bigint, n_removed bigint, kept string")
