"""The nearest examples against cosines with all of them, worked out term by term. All texts are made up."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from starmart.llm import toxicity


def vector(text: str, importance: dict[int, float]) -> dict[int, float]:
    words = re.findall("[a-z0-9]+", text)
    terms = Counter(words + [("stem", w[:n]) for w in words for n in toxicity.STEMS if len(w) > n])
    named = {}
    for term, n in terms.items():
        found = (term if isinstance(term, str) else term[1]).encode()
        key = toxicity._terms(np.frombuffer(found, np.uint8), np.array([0, len(found)]))[0][0]
        named[key] = named.get(key, 0) + n
    weights = {t: (1 + math.log(n)) * importance[t] for t, n in named.items() if t in importance}
    length = math.sqrt(sum(w * w for w in weights.values())) or 1
    return {t: w / length for t, w in weights.items()}


def test_nearest_examples_equal_a_full_comparison(spark):
    rng = random.Random(9)
    subjects = [[f"{a}{b}{c}" for b in "aeiou" for c in "nrst"] for a in ("b", "kl", "m", "pr")]
    text = lambda i: " ".join(rng.choice(subjects[i % 4]) for _ in range(rng.randrange(0, 30))) + " zonkhead" * (i % 9 == 0)
    rows = [(i, text(i), int(i % 9 == 0)) for i in range(700)]
    rows += [(1000 + i, rows[5][1], 0) for i in range(40)]  # ties: copies of one example
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id % 7 > 0").select("doc_id", "toxic"))
    fitted, model = model, model.examples.value
    importance = dict(zip(model.terms.tolist(), model.importance.tolist()))
    vectors = {i: vector(t, importance) for i, t, _ in rows}
    asked = [r for r in rows if r[0] % 10 < 3]
    batch = pa.RecordBatch.from_pydict({"doc_id": [r[0] for r in asked], "text": [r[1] for r in asked]})
    found = {r["doc_id"]: r for b in toxicity._score(fitted.examples, 15, fitted.slope, fitted.shift)(iter([batch])) for r in b.to_pylist()}
    toxic = dict(zip(model.ids.tolist(), model.toxic.tolist()))
    place = {i: n for n, i in enumerate(model.ids.tolist())}
    for i, _, _ in asked:
        cosines = {e: sum(w * vectors[e].get(t, 0) for t, w in vectors[i].items()) for e in toxic if e != i}
        near = sorted((e for e, c in cosines.items() if round(c, 4) > 0), key=lambda e: (-round(cosines[e], 4), place[e]))[:15]
        votes = sum(cosines[e] * toxic[e] for e in near) + toxicity.BACKGROUND_VOTE * model.background
        share = votes / (sum(cosines[e] for e in near) + toxicity.BACKGROUND_VOTE)
        expected = 1 / (1 + math.exp(-(fitted.slope * math.log(max(share, 1e-3) / (1 - max(share, 1e-3))) + fitted.shift)))
        assert math.isclose(found[i]["score"], expected, abs_tol=0.02), (i, found[i], expected)
        assert i not in found[i]["evidence"]
        assert all(cosines[e] >= cosines[near[min(2, len(near) - 1)]] - 1e-4 for e in found[i]["evidence"])


def test_the_index_takes_little_more_memory_than_its_weights():
    examples, terms = 1024, 512
    each = np.arange(terms + 1)
    model = toxicity.Examples(
        np.arange(terms, dtype=np.uint64), np.ones(terms, np.float32), np.arange(examples), np.zeros(examples), np.ones(examples),
        each * examples, np.tile(np.arange(examples, dtype=np.uint16), terms), each, each * examples, np.ones(terms, np.float32), 0.1)
    tracemalloc.start()
    try:
        index = toxicity.Index(model)
        assert tracemalloc.get_traced_memory()[1] < 2 * index._weights.nbytes
    finally:
        tracemalloc.stop()
    assert (index._weights == 1).all()


def test_a_comparison_holds_one_table_of_cosines():
    examples, texts, terms = 8192, 256, 8
    each, rare = np.arange(terms + 1), 64
    model = toxicity.Examples(
        np.arange(terms, dtype=np.uint64), np.ones(terms, np.float32), np.arange(examples), np.zeros(examples), np.ones(examples),
        each * rare, np.arange(terms * rare, dtype=np.uint16), each, each * rare, np.ones(terms, np.float32), 0.1)
    index = toxicity.Index(model)
    asked = np.arange(texts) % terms, np.ones(texts, np.float32), np.arange(texts + 1)
    tracemalloc.start()
    try:
        found = index.nearest(*asked, 15, np.full(texts, -1))
        assert tracemalloc.get_traced_memory()[1] < 1.8 * texts * examples * 4
    finally:
        tracemalloc.stop()
    for term, (near, cosines) in zip(asked[0], found):
        assert near.tolist() == list(range(term * rare, term * rare + 15)) and (cosines == 1).all()


def test_a_cluster_scores_in_the_workers_that_it_has():
    for master, expected in (("spark://host:7077", {}), ("local-cluster[2,1,1024]", {}), ("local[4]", {"OMP_NUM_THREADS": "1"}), ("local", {"OMP_NUM_THREADS": "1"})):
        context = SimpleNamespace(master=master, environment={})
        with toxicity._one_thread(SimpleNamespace(sparkContext=context)):
            assert context.environment == expected
        assert context.environment == {}
