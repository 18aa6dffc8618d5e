"""Score texts for toxicity by their nearest labelled examples.

Texts are compared by TF-IDF cosine over all terms of the examples: words and word
beginnings, so that inflected forms meet. A term weighs more the likelier a text with
it is toxic; otherwise a long text's subject would outweigh an insult.

The examples' vectors form an inverted index. Examples with a similar vocabulary stand
together in blocks, and for each common term the index holds its highest weight in every
block. These bound what a block's examples can reach, so that blocks too far from a text are
skipped; the nearest examples are still exact. Their labels vote by closeness, together
with the share of toxic texts among examples without any term, which is also the vote
on texts that share no term with the examples. Votes on examples that are left out of
their own vote then calibrate the scores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import checkpoint_root
from starmart.llm.words import ALPHANUMERIC, LOWER, Spans, pieces, ragged, split

#: Lengths in bytes of the word beginnings that count as terms beside whole words.
STEMS = (4, 5, 6)
#: Weight of a term without any link with toxic examples, where one found only in them nears 1.
PLAIN_WEIGHT = 0.01
#: Examples with the usual share of toxic ones that are added to a term's own, so that a rare term needs more than chance.
PRIOR_EXAMPLES = 5
#: Share of examples from which a term counts as common.
COMMON = 1 / 10
#: Examples in a block.
BLOCK = 128
#: Blocks compared first, whose nearest examples tell which others can be skipped.
SEEDS = 6
#: Texts compared at once.
ROWS = 256
#: Common terms whose weights are worked out at once.
TERMS = 16
#: Most frequent terms by which examples are put in order.
LEADING = 64
#: About how many examples calibrate the scores, and how many votes the uncalibrated scale weighs.
CALIBRATING, UNCHANGED = 2000, 50
#: Weight of the background share in each vote, as of an example at cosine 1.
BACKGROUND_VOTE = 0.5


#: Bits for an example's number and for a term's occurrences in it, while postings are sorted; counts above that weigh no more.
NUMBER_BITS, COUNT_BITS = 20, 18


class Examples(NamedTuple):
    """Labelled texts as an inverted index.

    A term's examples stand together, and within them those with equally many occurrences: a run, which shares one gain.
    An example's weight for a term is the run's gain by the term's importance by the example's scale.
    """

    terms: np.ndarray  # sorted hashes
    importance: np.ndarray  # of each term: inverse document frequency by link with toxicity
    ids: np.ndarray  # of the examples, in index order
    toxic: np.ndarray
    scale: np.ndarray  # makes each example's vector one of length 1
    first: np.ndarray  # for term t, postings [t] to the next entry
    postings: np.ndarray  # examples
    first_run: np.ndarray  # for term t, runs [t] to the next entry
    run: np.ndarray  # where each run begins, with a final total
    gain: np.ndarray
    background: float


class Model(NamedTuple):
    examples: Broadcast  # sent to all tasks once, for calibrating and scoring
    slope: float = 1.0  # of the calibrated score's log odds over the vote's
    shift: float = 0.0


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms and the text of each."""
    starts, ends, first = split(data, offsets, ALPHANUMERIC)
    hashes, owner = Spans(LOWER[data]), np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [(hashes.hash(starts, ends), owner)]
    for size in STEMS:
        long = ends - starts > size
        found.append((hashes.hash(starts[long], starts[long] + size), owner[long]))
    return np.concatenate([h for h, _ in found]), np.concatenate([o for _, o in found])


def _numbered(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All distinct terms; each text's distinct terms by their place there, their numbers of occurrences, and each text's first term (with a final total)."""
    hashes, owner = _terms(data, offsets)
    distinct, place = np.unique(hashes, return_inverse=True)
    size = max(1, len(distinct))
    found, counts = np.unique(owner * size + place, return_counts=True)  # by text, then by hash
    return distinct, found % size, counts, np.searchsorted(found, np.arange(len(offsets)) * size)


def _counted(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms, their numbers of occurrences, and each text's first term (with a final total)."""
    distinct, place, counts, first = _numbered(data, offsets)
    return distinct[place], counts, first


def _unit(weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Weights scaled so that each text's vector has length 1."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    length = np.sqrt(np.bincount(owner, weights.astype(float) ** 2, minlength=len(first) - 1))
    return (weights / np.maximum(1e-12, length)[owner]).astype(np.float32)


def _vectors(model: Examples, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of known terms, their weights (of length 1 together for each text), and each text's first term."""
    distinct, term, counts, first = _numbered(data, offsets)
    if not len(model.terms):
        return np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros_like(first)
    place = np.minimum(np.searchsorted(model.terms, distinct), len(model.terms) - 1)
    known, place = (model.terms[place] == distinct)[term], place[term]
    first = np.r_[0, np.cumsum(known)][first]
    place = place[known]
    return place, _unit((1 + np.log(counts[known])) * model.importance[place], first), first


class Index:
    """The examples nearest to texts."""

    def __init__(self, model: Examples) -> None:
        self._model = model
        counts = np.diff(model.first)
        common = np.flatnonzero(counts > COMMON * len(model.ids))
        self._column = np.full(len(counts), -1)
        self._column[common] = np.arange(len(common))
        self._blocks = -(-len(model.ids) // BLOCK)
        self._weights = np.zeros((self._blocks, len(common), BLOCK), np.float32)
        for low in range(0, len(common), TERMS):
            terms = common[low : low + TERMS]
            example = model.postings[ragged(model.first[terms], counts[terms])].astype(np.int64)
            column = np.repeat(np.arange(low, low + len(terms)), counts[terms])
            gains, sizes, _ = self._runs(terms, model.importance[terms])
            self._weights[example // BLOCK, column, example % BLOCK] = np.repeat(gains, sizes) * model.scale[example]
        self._bytes = memoryview(model.postings.view(np.uint8))  # sliced faster than an array
        self._scale = np.zeros(self._blocks * BLOCK, np.float32)
        self._scale[: len(model.ids)] = model.scale
        self._highest = np.ascontiguousarray(self._weights.max(2).T) if self._blocks else np.zeros((len(common), 0), np.float32)

    def _runs(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each run of the terms, the term's weight by the run's gain, and the run's postings; and each term's first run (with a final total)."""
        model = self._model
        runs = model.first_run[terms + 1] - model.first_run[terms]
        at = ragged(model.first_run[terms], runs)
        return np.repeat(weights, runs) * model.gain[at], model.run[at + 1] - model.run[at], np.r_[0, np.cumsum(runs)]

    def _rare(self, terms: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
        """What terms that aren't common add to each text's cosines with all examples."""
        model = self._model
        cosines = np.zeros((len(first) - 1, self._blocks * BLOCK), np.float32)
        gains, sizes, first_run = self._runs(terms, weights * model.importance[terms])
        gains = gains.astype(np.float32)  # unpickled arrays have a type object of their own, with which np.add.at is 25 times slower
        size_of = model.postings.itemsize
        begins, ends = (model.first[terms] * size_of).tolist(), (model.first[terms + 1] * size_of).tolist()
        for row, a, b in zip(cosines, first[:-1], first[1:]):
            found = np.frombuffer(b"".join([self._bytes[i:j] for i, j in zip(begins[a:b], ends[a:b])]), model.postings.dtype)
            runs = slice(first_run[a], first_run[b])
            np.add.at(row, found.astype(np.intp), np.repeat(gains[runs], sizes[runs]))
            row *= self._scale
        return cosines

    def nearest(self, terms: np.ndarray, weights: np.ndarray, first: np.ndarray, k: int, without: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, the k nearest examples and their cosines; without: an example that is left out, or -1."""
        texts = len(first) - 1
        owner, column = np.repeat(np.arange(texts), np.diff(first)), self._column[terms]
        common = column >= 0
        asked = np.zeros((texts, len(self._highest)), np.float32)
        asked[owner[common], column[common]] = weights[common]
        cosines = self._rare(terms[~common], weights[~common], np.r_[0, np.cumsum(~common)][first])
        cosines[np.flatnonzero(without >= 0), without[without >= 0]] = -np.inf
        blocks, every = cosines.reshape(texts, self._blocks, BLOCK), np.arange(texts)[:, None]
        bound = asked @ self._highest + blocks.max(2)
        some = min(self._blocks, SEEDS + -(-k // BLOCK))
        best = np.argpartition(-bound, some - 1, 1)[:, :some]
        seen = np.zeros(bound.shape, bool)
        seen[every, best] = True
        self._compare(asked, cosines, seen)
        held = blocks[every, best].reshape(texts, -1)
        least = np.partition(held, -k, 1)[:, -k] if held.shape[1] >= k else np.zeros(texts)
        wanted = ~seen & (bound > 0) & (bound >= least[:, None] - 1e-4)
        self._compare(asked, cosines, wanted)
        blocks[~(seen | wanted)] = -1
        found = []
        for row, limit in zip(cosines, least):
            near = np.flatnonzero(row >= limit - 1e-4)
            near = near[nearest(row[near], k)]
            found.append((near, row[near].astype(float)))
        return found

    def _compare(self, asked: np.ndarray, cosines: np.ndarray, wanted: np.ndarray) -> None:
        """Add what common terms bring to the cosines of texts with the examples of the wanted blocks."""
        for block in np.flatnonzero(wanted.any(0)):
            rows, columns = np.flatnonzero(wanted[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
            cosines[rows, columns] += asked[rows] @ self._weights[block]


def nearest(cosines: np.ndarray, k: int) -> np.ndarray:
    """The k examples with the highest cosines above 0, the nearest first; equal ones in index order."""
    cosines = np.round(cosines, 5)
    least = np.partition(cosines, len(cosines) - k)[len(cosines) - k] if len(cosines) > k else 0
    found = np.flatnonzero((cosines >= least) & (cosines > 0))
    return found[np.argsort(-cosines[found], kind="stable")][:k]


def _importance(texts: np.ndarray, toxic: np.ndarray, total: int, bad: float) -> np.ndarray:
    """Weight of terms that stand in so many examples and so many toxic ones."""
    usual = bad / max(1, total)
    excess = np.maximum(0, (toxic + PRIOR_EXAMPLES * usual) / (texts + PRIOR_EXAMPLES) - usual)
    return (np.log((1 + total) / (1 + texts)) + 1) * (PLAIN_WEIGHT + excess**2)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many examples, and in how many toxic ones, each term stands."""
    for batch in batches:
        found, toxic = [], []
        for row, end, data, offsets in pieces(batch.column(2)):
            hashes, _, first = _counted(data, offsets)
            found.append(hashes)
            toxic.append(np.repeat(batch.column(1).slice(row, end - row).to_numpy(), np.diff(first)))
        if found:
            terms, place = np.unique(np.concatenate(found), return_inverse=True)
            bad = np.bincount(place, np.concatenate(toxic), len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.bincount(place, minlength=len(terms))), pa.array(bad)], ["term", "texts", "toxic"])


def _number(shared):
    """Each example's terms by number with their occurrences, its scale, and its most frequent one of the leading terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, importance, leading = shared.value
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(2)):
                hashes, counts, first = _counted(data, offsets)
                place = np.searchsorted(terms, hashes)
                owner = np.repeat(np.arange(end - row), np.diff(first))
                squares = np.bincount(owner, ((1 + np.log(counts)) * importance[place]) ** 2, minlength=end - row)
                often, cuts = np.where(leading[place], counts, 0), list(zip(first[:-1], first[1:]))
                groups = [int(place[a + often[a:b].argmax()]) if often[a:b].any() else -1 for a, b in cuts]
                keys = (place.astype(np.uint64) << np.uint64(COUNT_BITS) | np.minimum(counts, (1 << COUNT_BITS) - 1).astype(np.uint64)) << np.uint64(NUMBER_BITS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row), pa.array(groups, pa.int64()),
                     pa.array(1 / np.sqrt(np.maximum(1e-24, squares))), pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary())],
                    ["doc_id", "toxic", "leading", "scale", "keys"])
    return run


def fit(documents: DataFrame, labels: DataFrame, examples: int = 20_000) -> Model:
    """Index labelled texts. labels: doc_id and toxic (0 or 1); rows with a null in either are left out.

    examples: at most so many are used, chosen by a hash of doc_id. This bounds the model's size.
    """
    spark = documents.sparkSession
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("bigint")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    rows = spark.createDataFrame([tuple(r) for r in chosen.collect()], "doc_id bigint, toxic int")
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    folder = f"{checkpoint_root(spark)}/examples-{uuid.uuid4().hex}"
    texts.join(F.broadcast(rows), "doc_id").select("doc_id", "toxic", "text").write.parquet(folder)
    known = spark.read.parquet(folder)

    counted = known.mapInArrow(_term_counts, "term bigint, texts bigint, toxic bigint")
    summed = counted.groupBy("term").agg(F.sum("texts").cast("int").alias("texts"), F.sum("toxic").cast("int").alias("toxic")).toArrow()
    terms, holding, bad = (summed[c].to_numpy() for c in ("term", "texts", "toxic"))
    del summed
    order = np.argsort(terms.view(np.uint64))
    terms, holding, bad = terms.view(np.uint64)[order], holding[order], bad[order]
    total, toxic_total = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    importance = _importance(holding, bad, total, toxic_total).astype(np.float32)
    leading = np.zeros(len(terms), bool)
    leading[np.argsort(-holding, kind="stable")[:LEADING]] = True

    shared = spark.sparkContext.broadcast((terms, importance, leading))
    keys, sizes, about = np.empty(holding.sum(), np.uint64), [], []
    at = 0
    numbered = known.mapInArrow(_number(shared), "doc_id bigint, toxic int, leading bigint, scale double, keys binary")
    for number, row in enumerate(numbered.toLocalIterator()):  # one partition at a time
        found = np.frombuffer(row["keys"], np.uint64)
        keys[at : at + len(found)] = found | np.uint64(number)
        at += len(found)
        sizes.append(len(found))
        about.append(row[:4])
    shared.destroy()
    ids, toxic, group, scale = (np.array([r[i] for r in about], kind) for i, kind in enumerate((np.int64, float, np.int64, float)))
    in_order = np.lexsort((np.arange(len(ids)), ids, toxic, group))
    rank = np.argsort(in_order).astype(np.uint16 if len(ids) < 1 << 16 else np.uint32)
    keys.sort()
    postings = np.empty(len(keys), rank.dtype)
    for low in range(0, len(keys), 1 << 20):
        postings[low : low + (1 << 20)] = rank[(keys[low : low + (1 << 20)] & np.uint64((1 << NUMBER_BITS) - 1)).astype(np.int64)]
    keys >>= np.uint64(NUMBER_BITS)
    run = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    codes, run = keys[run], np.append(run, len(keys)).astype(np.int32)
    del keys
    first_run = np.searchsorted(codes >> np.uint64(COUNT_BITS), np.arange(len(terms) + 1).astype(np.uint64)).astype(np.int32)
    gain = 1 + np.log(codes & np.uint64((1 << COUNT_BITS) - 1), dtype=np.float32, casting="unsafe")
    silent = toxic[np.array(sizes, np.int64) == 0]
    made = Examples(terms, importance, ids[in_order], toxic[in_order], scale[in_order], np.r_[0, np.cumsum(holding, dtype=np.int64)], postings,
                    first_run, run, gain, float((silent.sum() + 0.1) / (len(silent) + 2)))
    return _calibrated(Model(spark.sparkContext.broadcast(made)), known)


def _odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def _calibrated(model: Model, known: DataFrame) -> Model:
    """Fit the scores to the labels of some examples, on which all others have voted."""
    share = CALIBRATING / max(CALIBRATING, len(model.examples.value.ids))
    some = known.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 16)) < int(share * (1 << 16)))
    votes = score_toxicity(some, model).join(some.select("doc_id", "toxic").distinct(), "doc_id").select("score", "toxic").toArrow()
    odds, label = _odds(votes["score"].to_numpy()), votes["toxic"].to_numpy().astype(float)
    steps = np.linspace(-6, 6, 25)  # the uncalibrated scale counts as votes that came true
    odds, inputs = np.r_[odds, steps], np.r_[np.ones(len(label)), np.full(len(steps), UNCHANGED / len(steps))]
    label = np.r_[label, 1 / (1 + np.exp(-steps))]
    slope, shift = 1.0, 0.0
    for _ in range(20):  # Newton's method
        share = 1 / (1 + np.exp(-(slope * odds + shift)))
        x = np.stack([odds, np.ones_like(odds)])
        change = np.linalg.solve((x * (inputs * share * (1 - share))) @ x.T + 1e-6 * np.eye(2), x @ (inputs * (label - share)))
        slope, shift = slope + change[0], shift + change[1]
    return model._replace(slope=float(slope), shift=float(shift))


def _score(examples: Broadcast, k: int, slope: float, shift: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = examples.value
        index = Index(m)
        by_id = np.argsort(m.ids, kind="stable")
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(1)):
                votes, evidence = np.full(end - row, m.background), [[] for _ in range(end - row)]
                terms, weights, first = _vectors(m, data, offsets)
                ids = batch.column(0).slice(row, end - row).fill_null(-1).to_numpy()
                place = by_id[np.minimum(np.searchsorted(m.ids, ids, sorter=by_id), len(m.ids) - 1)] if len(m.ids) else ids
                itself = np.where(m.ids[place] == ids, place, -1) if len(m.ids) else ids
                for low in range(0, end - row if len(terms) else 0, ROWS):
                    cuts = first[low : low + ROWS + 1]
                    near = index.nearest(terms[cuts[0] : cuts[-1]], weights[cuts[0] : cuts[-1]], cuts - cuts[0], k, itself[low : low + ROWS])
                    for i, (found, cosines) in enumerate(near, low):
                        votes[i] = (cosines @ m.toxic[found] + BACKGROUND_VOTE * m.background) / (cosines.sum() + BACKGROUND_VOTE)
                        evidence[i] = m.ids[found[:3]].tolist()
                scores = 1 / (1 + np.exp(-(slope * _odds(votes) + shift)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])
    return run


@contextmanager
def _one_thread(spark: SparkSession) -> Iterator[None]:
    """Matrix products in functions made here run on one thread: Spark's tasks already keep all cores busy.

    Executors of a cluster are started that way. A setting of our own would give them a second
    set of Python workers, beside idle ones that still hold memory, so only local mode gets one.
    """
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        yield
        return
    settings, name = spark.sparkContext.environment, "OMP_NUM_THREADS"
    before = settings.get(name)
    settings[name] = "1"
    try:
        yield
    finally:
        if before is None:
            del settings[name]
        else:
            settings[name] = before


def score_toxicity(documents: DataFrame, model: Model, k: int = 15) -> DataFrame:
    """A toxicity score from 0 to 1 for each document, and the doc_ids of the nearest examples as evidence.

    Reads doc_id and text; other columns are ignored and each row stands for itself. A null or
    empty text, or one that shares no term with the examples, has the model's background score and no evidence.
    An example has no vote on the document with its own doc_id.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    with _one_thread(documents.sparkSession):
        return texts.mapInArrow(_score(model.examples, k, model.slope, model.shift), "doc_id bigint, score double, evidence array<bigint>")
