"""Short fingerprints of texts whose agreement estimates how much the texts share.

One-permutation MinHash: each five-word run is hashed once, the hash picks one of
`BINS` bins, and a bin keeps its least hash. An empty bin borrows from a full one
that depends on the bin alone, so equal sets borrow alike. Only the low `BITS`
bits of each bin are stored; two unrelated bins agree by chance once in 2**BITS
times, which the likeness corrects for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import mix, pieces, shingle_hashes

BINS = 512
BITS = 4


def fingerprints(texts: pa.Array, size: int = 5) -> np.ndarray:
    """Packed fingerprints, one row of bytes per text; the last byte says whether the text has words."""
    empty = np.uint64(2**64 - 1)
    packed = np.zeros((len(texts), BINS * BITS // 8 + 1), np.uint8)
    for row, end, data, offsets in pieces(texts):
        hashes, first = shingle_hashes(data, offsets, size)
        bins = np.full((end - row, BINS), empty)
        owner = np.repeat(np.arange(end - row), np.diff(first))
        np.minimum.at(bins.reshape(-1), owner * BINS + (hashes % np.uint64(BINS)).astype(np.int64), mix(hashes))
        full = bins != empty
        some = full.any(1)
        at, to = np.nonzero(~full & some[:, None])
        tries = 0
        while len(at):
            tries += 1
            source = (mix(to.astype(np.uint64) + np.uint64(tries * BINS)) % np.uint64(BINS)).astype(np.int64)
            found = full[at, source]
            bins[at[found], to[found]] = bins[at[found], source[found]]
            at, to = at[~found], to[~found]
        low = (bins & np.uint64(2**BITS - 1)).astype(np.uint8) * some[:, None].astype(np.uint8)
        packed[row:end, :-1] = low[:, ::2] << BITS | low[:, 1::2]
        packed[row:end, -1] = some
    return packed


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common runs of each pair of fingerprints, 0 to 1; two texts without words are alike."""
    x = a[:, :-1] ^ b[:, :-1]
    same = ((x >> BITS == 0).mean(1) + (x & (2**BITS - 1) == 0).mean(1)) / 2
    chance = 2.0**-BITS
    return np.where(a[:, -1] == b[:, -1], np.clip((same - chance) / (1 - chance), 0, 1), 0)


def _hex(packed: np.ndarray) -> pa.Array:
    return pa.array([row[:-1].tobytes().hex() if row[-1] else "" for row in packed], pa.string())


def _compare(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row waits for the one after it
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            held = rows.slice(rows.num_rows - 1)
            texts = rows.column(3).fill_null("")
            plain = texts.to_pylist()
            part, guest = rows.column(0).to_numpy(), rows.column(1).to_numpy(zero_copy_only=False)
            use = np.flatnonzero((part[:-1] == part[1:]) & ~guest[:-1])
            edited = pa.array([plain[i][: len(plain[i]) - len(plain[i]) // 2] + plain[i + 1][: len(plain[i]) // 2] for i in use], pa.string())
            own, other = fingerprints(texts, size), fingerprints(edited, size)
            yield pa.RecordBatch.from_arrays([
                rows.column(2).take(pa.array(use)), pa.array([len(plain[i]) for i in use], pa.int64()),
                pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in edited], pa.string()), _hex(own[use]), _hex(other),
                pa.array(likeness(own[use], other)), pa.array(likeness(own[use], own[use + 1]))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
    return run


def compare_with_edits(documents: DataFrame, size: int = 5, parts: int | None = None) -> DataFrame:
    """Fingerprint each text, an edited text and the next document's text, to show how likeness falls with edits.

    The edited text ends in the start of the next document (by descending doc_id; the first
    follows the last) in place of its own second half. Reads doc_id and text; other columns
    are ignored. Null texts count as empty; texts without words have an empty fingerprint.
    Rows with a null doc_id are left out; those that share a doc_id follow each other by text.
    parts: ranges of doc_id that are sorted apart, by default as many as shuffle partitions.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    shares = [i / parts for i in range(parts)]
    cuts = sorted(set(texts.agg(F.percentile_approx("doc_id", shares, 50 * parts)).first()[0] or []))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("doc_id"))) if cuts else F.lit(0)
    texts = texts.withColumn("part", part.cast("int"))
    # One row per range: the document that starts it also follows the last one of the range above.
    heads = sorted(tuple(r) for r in texts.groupBy("part").agg(F.max("doc_id")).collect())
    above = [part for part, _ in heads[1:] + heads[:1]]
    follows = spark.createDataFrame([(head, to) for (_, head), to in zip(heads, above)], "doc_id bigint, part int")
    guests = (texts.drop("part").join(F.broadcast(follows), "doc_id").groupBy("doc_id", "part").agg(F.max("text").alias("text"))
              .select("part", F.lit(True).alias("guest"), "doc_id", "text"))
    rows = texts.select("part", F.lit(False).alias("guest"), "doc_id", "text").union(guests)
    return (rows.repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc("doc_id"), F.desc("text"))
            .mapInArrow(_compare(size), "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"))
