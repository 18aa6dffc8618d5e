"""Score documents for quality with two classifiers that teach each other.

One sees the text's content: which characters and words it uses. The other sees
what a crawler knows of a page without reading it: length, language, source,
number of lines and how far the text compresses. Both start from labelled
documents. In each round either one labels the unlabelled documents it is surest
of, and the other learns from them too. Their scores are calibrated on labelled
documents that took no part, and combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import NOT_SPACE, Spans, pieces, split

LANGUAGE_SLOTS, SOURCE_SLOTS = 8, 32
CONTENT = 9
METADATA = 5 + LANGUAGE_SLOTS + SOURCE_SLOTS
COLUMNS = "doc_id bigint, content array<double>, metadata array<double>"


class Model(NamedTuple):
    means: list[np.ndarray]  # by view: content, metadata
    scales: list[np.ndarray]
    weights: list[np.ndarray]
    calibration: np.ndarray  # intercept and a factor for each view's score


def _content(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of kinds of characters, and how long and how varied the words are."""
    length = np.maximum(1, np.diff(offsets))
    kinds = np.array([[chr(b).isupper(), chr(b).isdigit(), b < 128 and not chr(b).isalnum() and b > 32, b in b".,;?", b in b"\n"] for b in range(256)], float)
    kinds[128:] = 0
    sums = [np.r_[0, np.cumsum(kinds[data, k])] for k in range(kinds.shape[1])]
    shares = [(s[offsets[1:]] - s[offsets[:-1]]) / length for s in sums]
    starts, ends, first = split(data, offsets, NOT_SPACE)
    words, hashes = np.maximum(1, np.diff(first)), Spans(data).hash(starts, ends)
    again = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]])] if len(hashes) else np.zeros(1)
    varied = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])]) / words
    return np.column_stack([*shares, length / words / 10, varied, np.log(words) * varied, (again[first[1:]] - again[first[:-1]]) / words])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in pieces(batch.column(1)):
            content = _content(data, offsets)
            metadata = np.zeros((end - row, METADATA))
            for i in range(end - row):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                size = max(1, len(text))
                metadata[i, :5] = np.log(size), min(2.0, len(zlib.compress(text, 1)) / size), 50 / (50 + size), np.log(1 + text.count(b"\n")), text.count(b"\n") / size * 100
                for value, slots, at in ((batch.column(2)[row + i].as_py(), LANGUAGE_SLOTS, 5), (batch.column(3)[row + i].as_py(), SOURCE_SLOTS, 5 + LANGUAGE_SLOTS)):
                    metadata[i, at + zlib.crc32((value or "").encode()) % slots] = 1
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, v.size + 1, v.shape[1], dtype=np.int32)), pa.array(v.reshape(-1))) for v in (content, metadata)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *lists], ["doc_id", "content", "metadata"])


def _spread(x: np.ndarray) -> np.ndarray:
    """Standardised values, their squares for optima in between, and a constant."""
    x = np.clip(x, -5, 5)
    return np.column_stack([x, x**2, np.ones(len(x))])


def _learn(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (weight * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(documents: DataFrame, labels: DataFrame, labelled: int = 20_000, unlabelled: int = 20_000, rounds: int = 5, share: float = 0.05) -> Model:
    """Co-train both classifiers. labels: doc_id and quality (0 or 1); rows with a null are left out.

    labelled, unlabelled: at most so many documents of each are used, chosen by a hash of doc_id.
    share: part of the unlabelled documents that each classifier labels in a round.
    """
    spark = documents.sparkSession
    first = lambda rows, n: rows.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).collect()
    known = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int")).where("doc_id is not null and quality is not null")
    chosen = first(known, labelled) + first(documents.select(F.col("doc_id").cast("bigint")).where("doc_id is not null").join(known, "doc_id", "left_anti").withColumn("quality", F.lit(-1)), unlabelled)
    rows = spark.createDataFrame([tuple(r) for r in chosen], "doc_id bigint, quality int")
    found = describe(documents.join(F.broadcast(rows.select(F.col("doc_id"))), "doc_id", "left_semi")).join(F.broadcast(rows), "doc_id").orderBy("doc_id").collect()
    y = np.array([r.quality for r in found], float)
    raw = [np.array([r.content for r in found]).reshape(-1, CONTENT), np.array([r.metadata for r in found]).reshape(-1, METADATA)]
    means = [v.mean(0) if len(v) else np.zeros(v.shape[1]) for v in raw]
    scales = [v.std(0) + 1e-3 if len(v) else np.ones(v.shape[1]) for v in raw]
    views = [_spread((v - m) / s) for v, m, s in zip(raw, means, scales)]
    held = (np.arange(len(y)) % 4 == 0) & (y >= 0)
    taught = [np.where(held | (y < 0), np.nan, y) for _ in views]
    prior = np.nanmean(taught[0]) if (~np.isnan(taught[0])).any() else 0.5
    weights = [np.zeros(v.shape[1]) for v in views]
    for _ in range(rounds + 1):
        weights = [_learn(v[~np.isnan(t)], t[~np.isnan(t)], np.where(y[~np.isnan(t)] < 0, 0.5, 1.0)) for v, t in zip(views, taught)]
        for teacher, pupil in ((0, 1), (1, 0)):
            score = np.where((y < 0) & np.isnan(taught[pupil]), views[teacher] @ weights[teacher], np.nan)
            order = np.argsort(score)[: int((~np.isnan(score)).sum())]
            n = int(share * (y < 0).sum())
            low, high = order[: int(n * (1 - prior))], order[len(order) - min(int(n * prior), len(order)) :]
            taught[pupil][low[score[low] < -1]] = 0
            taught[pupil][high[score[high] > 1]] = 1
    both = np.column_stack([np.ones(len(y)), *(np.clip(v @ w, -15, 15) for v, w in zip(views, weights))])
    return Model(means, scales, weights, _learn(both[held], y[held], np.ones(int(held.sum())), 0.1))


def describe(documents: DataFrame) -> DataFrame:
    """What both classifiers see of each document: doc_id, content and metadata."""
    return documents.select(F.col("doc_id").cast("bigint"), *(F.col(c).cast("string") for c in ("text", "lang", "source"))).mapInArrow(_features, COLUMNS)


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _features(batches):
            scores = []
            for k in (0, 1):
                raw = batch.column(1 + k).flatten().to_numpy().reshape(batch.num_rows, -1)
                scores.append(np.clip(_spread((raw - model.means[k]) / model.scales[k]) @ model.weights[k], -15, 15))
            both = np.column_stack([np.ones(batch.num_rows), *scores]) @ model.calibration
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(1 / (1 + np.exp(-s))) for s in (*scores, both))], ["doc_id", "content_score", "metadata_score", "score"])
    return run


def score_quality(documents: DataFrame, model: Model) -> DataFrame:
    """Quality from 0 to 1 for each document: doc_id, content_score, metadata_score, and score, which joins both.

    Reads doc_id, text, lang and source; other columns are ignored and each row stands for itself.
    A null text counts as empty, a null language or source as one more value.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), *(F.col(c).cast("string") for c in ("text", "lang", "source")))
    return rows.mapInArrow(_score(model), "doc_id bigint, content_score double, metadata_score double, score double")
