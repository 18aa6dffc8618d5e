"""Find documents that are near copies of each other, by min-max hashing.

A document's set holds its distinct runs of words. Under each of `HASHES`
permutations both the least and the greatest element of a set are kept, so one
evaluation gives two signature values; `BAND` of them form a band. Sets that
share a band are candidates, and two sets of similarity 0.8 share none of the
24 bands about 3 times in a million.

Candidates are confirmed on their full sets. A band may hold a large part of the
corpus, so its members aren't paired with each other. They are compared with one
hub, the same for all its bands, and linked ones fall into one component. What
still differs within a band is compared in blocks of bounded size: one matrix
product counts the common runs of all documents of two blocks, and only links
leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import checkpoint_root
from starmart.llm.words import mix, pieces, shingle_hashes
from starmart.operators.graph import connected

HASHES = 48
BAND = 4
#: Documents of a band compared at once with as many others.
BLOCK = 512


def _distinct(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(1)):
                sets = _distinct(*shingle_hashes(data, offsets, size))
                counts = np.array([len(s) for s in sets])
                full = np.flatnonzero(counts)
                values = np.concatenate(sets)
                at = (np.cumsum(counts) - counts)[full]
                bands = np.zeros((len(full), 2 * HASHES // BAND), np.uint64)
                for k, factor in enumerate(factors if len(full) else []):
                    order = values * factor
                    for extreme in (np.minimum, np.maximum):
                        band = bands[:, k * 2 // BAND]
                        band[:] = mix(band + extreme.reduceat(order, at) + np.uint64(k * 2 // BAND + 1))
                keys = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    keys[:, full] = np.add.reduceat(values, at), np.add.reduceat(mix(values), at)
                cuts = np.zeros(len(sets) + 1, np.int32)
                cuts[1:] = np.cumsum(np.where(counts > 0, bands.shape[1], 0))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(counts), *(pa.array(k.view(np.int64)) for k in keys),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(bands.reshape(-1).view(np.int64)))], ["doc_id", "n_shingles", "k1", "k2", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(1)):
                sets = _distinct(*shingle_hashes(data, offsets, size))
                cuts = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(sets).view(np.int64)))], ["doc_id", "items"])
    return run


def _links(percent: int):
    """Pairs of documents within a block row that may be linked, by 32-bit items: as many as collide within both documents are allowed for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                ids, label, items = (block.values.field(k) for k in ("first", "label", "items"))
                sizes = items.value_lengths().to_numpy()
                values, column, shared = np.unique(items.flatten().to_numpy(), return_inverse=True, return_counts=True)
                owner = np.repeat(np.arange(len(ids)), sizes)
                distinct = np.bincount(np.unique(owner * len(values) + column) // max(1, len(values)), minlength=len(ids))
                lost = np.minimum((sizes - distinct)[:, None], sizes - distinct)
                keep = shared[column] > 1
                column, owner = (np.cumsum(shared > 1) - 1)[column][keep], owner[keep]
                common = np.zeros((len(ids), len(ids)), np.float32)
                order = np.argsort(column, kind="stable")
                column, owner = column[order], owner[order]
                for low in range(0, int((shared > 1).sum()), 2048):
                    a, b = np.searchsorted(column, (low, low + 2048))
                    part = np.zeros((len(ids), 2048), np.float32)
                    part[owner[a:b], column[a:b] - low] = 1
                    common += part @ part.T
                label, ids = label.to_numpy(), ids.to_numpy()
                near = (100 * (common + lost) >= percent * (sizes[:, None] + sizes - common - lost)) & (label[:, None] < label)
                x, y = np.nonzero(near)
                # The closest pair joins two components; more of their links would tell nothing new.
                order = np.lexsort((-common[x, y] / (sizes[x] + sizes[y]), label[y], label[x]))
                x, y = x[order], y[order]
                new = np.ones(len(x), bool)
                new[1:] = (label[x[1:]] != label[x[:-1]]) | (label[y[1:]] != label[y[:-1]])
                x, y = x[new], y[new]
                yield pa.RecordBatch.from_arrays([pa.array(ids[x]), pa.array(ids[y])], ["a", "b"])
    return run


def near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Reads doc_id and text; other columns are ignored. Two documents are linked when their
    sets of `size`-word runs (A-Z in lower case, words between ASCII white space) have at
    least `percent` per cent of their union in common. A text of fewer words is one run; a
    null or empty text has an empty set and no links. Returns doc_id, n_shingles, component_id
    (the least doc_id reachable over links) and kept (whether that is the document itself).
    Rows that share a doc_id count as linked; rows with a null doc_id are left out.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = texts.mapInArrow(_signatures(size), "doc_id bigint, n_shingles bigint, k1 bigint, k2 bigint, bands array<bigint>").checkpoint()
    groups = signed.where("n_shingles > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    members = groups.select("first", F.explode("bands").alias("band"))
    # By hash, so that the same document leads most bands of its copies.
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("first"), "first")).alias("least")).where("n > 1")
    members = members.join(shared, "band").select("band", "first", (F.col("first") == F.col("least.first")).alias("hub")).checkpoint()
    sets = texts.join(members.select(F.col("first").alias("doc_id")).distinct(), "doc_id").mapInArrow(_sets(size), "doc_id bigint, items array<bigint>").checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("x", "y"))
        return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("items").alias("x")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col("items").alias("y")), "b")
                .where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))

    hubs = members.where("hub").select("band", F.col("first").alias("b"))
    links = confirmed(members.where("not hub").join(hubs, "band").select(F.col("first").alias("a"), "b").distinct()).checkpoint()
    rest = (members.where("not hub").join(connected(links).withColumnRenamed("node", "first"), "first", "left")
            .select("band", "first", F.coalesce("label", "first").alias("label")))
    # Bands with the same members are compared once.
    still = (rest.groupBy("band").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"), F.sum(F.xxhash64("first").cast("decimal(20,0)")).alias("who"))
             .where("low < high").groupBy("who", "n").agg(F.min("band").alias("band")))
    blocks = F.ceil(F.col("n") / BLOCK)
    rest = rest.join(still, "band").select("band", "first", "label", F.pmod(F.xxhash64("first", F.lit(1)), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    rest = (rest.join(sets.select(F.col("doc_id").alias("first"), F.transform("items", lambda x: F.shiftright(x, 32).cast("int")).alias("items")), "first")
            .groupBy("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .agg(F.collect_list(F.struct("first", "label", "items")).alias("block")))
    links = links.union(confirmed(rest.select("block").mapInArrow(_links(percent), "a bigint, b bigint").distinct()))
    labels = connected(links)
    named = groups.select("k1", "k2", "first").join(labels.withColumnRenamed("node", "first"), "first", "left").select("k1", "k2", F.coalesce("label", "first").alias("label"))
    component = F.coalesce("label", "doc_id")
    return signed.join(named, ["k1", "k2"], "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
