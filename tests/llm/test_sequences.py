"""Conversation tries, rearranged documents and packed sequences against plain Python versions. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import conversations, middles, packing, tokens

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TURN_SCHEMA = "conv_id long, turn long, role string, text string, depth long"


def trie_of(sequences: dict[int, tuple]) -> set[tuple]:
    """Every node of a trie, by comparing all beginnings."""
    members, children, made = defaultdict(list), defaultdict(list), {}
    for c, turns in sequences.items():
        for k in range(len(turns) + 1):
            members[turns[:k]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [made[child] for child in children[node]]
        ends = ",".join(str(c) for c in sorted(members[node]) if sequences[c] == node)
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        made[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                      sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest())
    return set(made.values())


@pytest.mark.parametrize("kind", ["varied", "copies", "long"])
def test_trie_has_every_beginning(spark, kind):
    rng = random.Random(4)
    size = {"varied": lambda: rng.randrange(1, 7), "copies": lambda: 3, "long": lambda: rng.choice([1, 60])}[kind]
    text = {"varied": lambda: rng.choice(["", "é", "no", "yes"]), "copies": lambda: "same", "long": lambda: rng.choice("ab")}[kind]
    turns = {c: [(rng.choice(["user", "tool"]) if kind == "varied" else "user", text()) for _ in range(size())] for c in range(300) if c != 200}
    rows = [(c, t, role if t or c else None, x or None, 9) for c, found in turns.items() for t, (role, x) in enumerate(found)]
    turns[0][0] = ("", turns[0][0][1])
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 9)], TURN_SCHEMA)
    paths = conversations.conversation_paths(table)
    assert {tuple(r) for r in conversations.prefix_trie(paths, shard_turns=50).collect()} == trie_of({c: tuple(t) for c, t in turns.items()})
    rebuilt = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(turns.get(c - c % 100, [])[:h] + own[h:])
    got = conversations.prefix_trie(conversations.share_beginnings(paths)).collect()
    assert {tuple(r) for r in got} == trie_of(rebuilt) and len(got) == len(trie_of(rebuilt))


def test_turns_without_a_number_come_first(spark):
    table = spark.createDataFrame([(1, 0, "user", "b", 0), (1, None, "user", "a", 0), (2, 5, "user", "a", 0), (2, 5, "user", "a", 0)], TURN_SCHEMA)
    got = {(r.depth, r.conv_id, r.n_convs) for r in conversations.prefix_trie(conversations.conversation_paths(table)).collect()}
    assert got == {(0, 1, 2), (1, 1, 2), (2, 1, 1), (2, 2, 1)}
    assert conversations.prefix_trie(conversations.conversation_paths(table.where("false"))).count() == 0


def test_double_array_holds_exactly_its_sequences():
    rng = random.Random(2)
    made = sorted({tuple(rng.randrange(40) for _ in range(rng.randrange(6))) for _ in range(3000)})
    sizes = np.array([len(s) for s in made])
    starts, labels = np.cumsum(sizes) - sizes, np.array([x for s in made for x in s])
    trie = conversations.DoubleArray(labels, starts, sizes)
    states = trie.walk(labels, starts, sizes)
    nodes = {s[:k + 1]: states[a + k] for s, a in zip(made, starts) for k in range(len(s))}
    assert min(states) > 0 and len(set(nodes.values())) == len(nodes) == (trie.check >= 0).sum()
    assert trie.walk(np.array([99, 1]), np.array([0]), np.array([2])).tolist() == [-1, -1]


def test_middles_are_moved_and_restored(spark):
    rng = random.Random(6)
    texts = {i: "".join(rng.choice(["é ", "word", " \n", "漢字", " x", "<", "S>"]) for _ in range(rng.randrange(40))) for i in range(400)}
    texts |= {500: None, 501: "", 502: " ", 503: "a<P>b c", 504: "a " * 40_000 + "w" * 90_000 + " b" * 40_000, 505: "one"}
    table = spark.createDataFrame([(i, t, "spm", 7) for i, t in texts.items()] * 2, "doc_id long, text string, form string, n long")
    got = middles.fill_in_middle(table).withColumn("restored", middles.restored_text(F.col("text"), F.col("form"))).collect()
    assert len(got) == 2 * len(texts) and {r.form for r in got} == {"plain", "psm", "spm"}
    for row in got:
        text = texts[row.doc_id] or ""
        units = UNIT.findall(text)
        draw = hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()
        h = [int(draw[8 * k : 8 * k + 8], 16) for k in range(4)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        expected = {"plain": text, "spm": f"<S>{s}<P>{p}<M>{m}", "psm": f"<P>{p}<S>{s}<M>{m}"}[form]
        assert tuple(row) == (row.doc_id, len(units), form, None if form == "plain" else len(p), None if form == "plain" else len(m), expected, text)
    assert middles.fill_in_middle(table.where("false")).count() == 0


def test_rank_index_is_exact():
    rng = np.random.default_rng(3)
    sizes = np.array([0, 1, 2, 5000, 0, 300])
    steps = rng.integers(0, 9, sizes.sum()) + (rng.random(sizes.sum()) < 0.001) * 10**6
    first = np.r_[0, np.cumsum(sizes)]
    values = np.concatenate([np.cumsum(steps[a:b]) for a, b in zip(first[:-1], first[1:])])
    index = middles.RankIndex(values, first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    assert (index[owner, np.arange(len(values)) - first[owner]] == values).all()
    assert index.segments < len(values) / 20


def test_documents_are_packed_without_loss(spark):
    rng = random.Random(8)
    ids = {i: [rng.randrange(1, 99) for _ in range(rng.choice([0, 3, 30, 63, 64, 65, 200]))] for i in range(900)}
    rows = [(i, bytearray(b"".join(x.to_bytes(4, "little") for x in v)) if v else None, 5) for i, v in ids.items()]
    pieces = packing.cut_documents(spark.createDataFrame(rows, "doc_id long, ids binary, length int"), 64)
    placed = packing.pack_pieces(pieces, 64, group_pieces=200)
    got = sorted((r for r in placed.collect()), key=lambda r: (r.doc_id, r.piece))
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        full = ids[r.doc_id] + [0]
        assert r.start == len(whole[r.doc_id]) and (r.length == 64 or r.piece == 0)
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in full[r.start : r.start + r.length]))
        whole[r.doc_id] += full[r.start : r.start + r.length]
        sequences[r.sequence_id].append((r.offset, full[r.start : r.start + r.length]))
    assert whole == {i: v + [0] for i, v in ids.items()}
    joined = {s: [x for _, part in sorted(parts) for x in part] for s, parts in sequences.items()}
    assert all(at == sum(len(p) for o, p in parts if o < at) for parts in sequences.values() for at, _ in parts)
    assert max(map(len, joined.values())) == 64 and len(joined) <= packing.fewest(np.array([r.length for r in got]), 64) + 3
    built = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.build_sequences(pieces, placed).collect()}
    assert built == joined
    assert packing.pack_pieces(pieces.where("false"), 64).count() == 0


def test_exchanges_save_sequences():
    rng = np.random.default_rng(1)
    for _ in range(20):
        sizes = rng.integers(300, 900, 2000)
        place = packing.pack(sizes, 2048)
        assert np.bincount(place, sizes).max() <= 2048 and packing.fewest(sizes, 2048) <= place.max() + 1 < packing.best_fit(sizes, 2048).max() + 1


def test_long_words_and_remembered_words_keep_their_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(7)
    texts = ["".join(rng.choice("abcdefgh") for _ in range(30_000)), "=" * 5000 + " the the", "aaa" * 2000 + " <|endoftext|>x", None, "the the " * 50]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (0, 40):
        for row in tokens.encode(table, path, lexicon_words=size).collect():
            assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
