"""Encode text with a byte-level BPE vocabulary and decode it again.

Most words of a corpus come from a short list. Their token ids are worked out
once and compiled into a minimal acyclic transducer: an automaton in which words
share beginnings and endings, and whose arcs carry numbers that add up to the
word's place in the list. Tasks map its table from a file and walk it for all
words of a batch at once. Words outside the list are merged pair by pair, in
the order of the vocabulary's merges, so the ids don't depend on the list.
"""

from __future__ import annotations

import atexit
import heapq
import json
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import Spans, pieces, ragged

LETTER, NUMBER, SPACE = 1, 2, 3
#: Longest word in bytes that the lexicon may hold.
LEXICON_BYTES = 64
#: Words above this length in bytes are merged one by one with a queue.
LONG_BYTES = 1024
#: Merged words that a task remembers before it starts afresh.
REMEMBERED = 1 << 20
#: Endings split off after an apostrophe.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def _character_classes() -> np.ndarray:
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    classes = np.zeros(0x110000, np.uint8)
    for value, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, text):
            classes[ord(found[0][0]) : ord(found[0][-1]) + 1] = value
    classes[0xD800:0xE000] = 0
    return classes


class Vocabulary:
    """A byte-level BPE vocabulary as arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            made = json.load(file)
        plain = [b for b in range(256) if chr(b).isprintable() and b not in (32, 173)]
        others = [b for b in range(256) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ids = made["model"]["vocab"]
        added = {t["content"]: t["id"] for t in made["added_tokens"]}
        texts = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in added}
        texts |= {i: token.encode() for token, i in added.items()}
        self.size = max(texts) + 1
        self.added = {token.encode(): i for token, i in added.items()}
        self.lengths = np.array([len(texts.get(i, b"")) for i in range(self.size)])
        self.bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(self.size)), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in made["model"]["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        self.parts = [(ids[a], ids[b]) for a, b in merges]
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.append(pairs[order], np.iinfo(np.int64).max), np.append(order, len(order))
        self.merged = np.array([ids[a + b] for a, b in merges] + [0], np.int64)
        self.classes = _character_classes()

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the pieces within which bytes are merged, each text's first, and the ids of added tokens (else -1)."""
        raw = data.tobytes()
        special = [(m.start(), m.end(), self.added[m[0]]) for m in regex.finditer(b"|".join(map(regex.escape, self.added)), raw)] if self.added else []
        text = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)  # where each character begins
        kind = self.classes[text]
        n = len(text)
        edge = np.zeros(n + 4, bool)
        edge[np.searchsorted(at, offsets)] = True
        edge[np.searchsorted(at, [x for s in special for x in s[:2]]).astype(int)] = True
        edge[n:] = True
        wide = np.append(text, [0, 0, 0])
        before = np.zeros(n, bool)
        before[1:] = (text[:-1] == 32)
        change = np.ones(n, bool)
        change[1:] = kind[1:] != kind[:-1]
        change |= edge[:n]
        last_space = np.zeros(n, bool)
        last_space[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:n]
        start = (change & ~((kind != SPACE) & before & ~edge[:n])) | last_space
        quote = np.flatnonzero((text == 39) & start & ~edge[1 : n + 1])
        for ending in CONTRACTIONS:
            hit = quote[wide[quote + 1] == ord(ending[0])]
            if len(ending) > 1:
                hit = hit[(wide[hit + 2] == ord(ending[1])) & ~edge[hit + 2]]
            start[hit + 1] = False
            after = hit + 1 + len(ending)
            start[after[after < n]] = True
        for a, b, _ in special:
            a, b = np.searchsorted(at, (a, b))
            start[a + 1 : b] = False
        starts = at[start]
        ids = np.full(len(starts), -1)
        ids[np.searchsorted(starts, [s[0] for s in special]).astype(int)] = [s[2] for s in special]
        return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets), ids

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, one after the other, and their number for each word."""
        counts = ends - starts
        long = np.flatnonzero(counts > LONG_BYTES)
        done = [(np.full(len(found), i), found) for i in long for found in [self._merge_long(data[starts[i] : ends[i]])]]
        counts[long] = 0
        ids, word = self.of_byte[data[ragged(starts, counts)]], np.repeat(np.arange(len(starts)), counts)
        while len(ids):
            pair = ids[:-1] * self.size + ids[1:]
            place = np.searchsorted(self.pairs, pair)
            rank = np.append(np.where((self.pairs[place] == pair) & (word[:-1] == word[1:]), self.ranks[place], len(self.merged) - 1), len(self.merged) - 1)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            ended = best == len(self.merged) - 1
            done.append((word[ended], ids[ended]))
            ids, word, join = ids[~ended], word[~ended], np.flatnonzero(((rank == best) & ~ended)[~ended])
            if len(join):  # of overlapping pairs, such as in aaa, every other one
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(join) > 1], np.arange(len(join)), 0))
                join = join[(np.arange(len(join)) - run) % 2 == 0]
                ids[join] = self.merged[rank[~ended][join]]
                ids, word = np.delete(ids, join + 1), np.delete(word, join + 1)
        word = np.concatenate([d[0] for d in done] or [word])
        order = np.argsort(word, kind="stable")
        return np.concatenate([d[1] for d in done] or [ids])[order], np.bincount(word, minlength=len(starts))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair is merged; pairs that never are have the last rank."""
        pair = left * self.size + right
        place = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[place] == pair, self.ranks[place], len(self.merged) - 1)

    def _merge_long(self, data: np.ndarray) -> np.ndarray:
        """Ids of one word. Pairs wait in a queue, so the time grows little faster than the word."""
        ids, never = self.of_byte[data], len(self.merged) - 1
        rank = self._ranks(ids[:-1], ids[1:])
        at = np.flatnonzero(rank < never)
        queue = (rank[at] * len(ids) + at).tolist()
        heapq.heapify(queue)
        ids, size = ids.tolist(), len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        known: dict[tuple[int, int], int] = {}

        def offer(i: int, j: int) -> None:
            pair = ids[i], ids[j]
            if pair not in known:
                known[pair] = int(self._ranks(*np.array(pair)[:, None])[0])
            if known[pair] < never:
                heapq.heappush(queue, known[pair] * size + i)

        merged, parts = self.merged.tolist(), self.parts
        while queue:
            found, i = divmod(heapq.heappop(queue), size)
            j = after[i]
            if j >= size or (ids[i], ids[j]) != parts[found]:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = merged[found], -1, after[j]
            if after[i] < size:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return np.array([i for i in ids if i >= 0], np.int64)


def compile_words(words: list[bytes]) -> np.ndarray:
    """The table of a minimal acyclic automaton that numbers sorted, distinct words.

    Row: a state, 0 being the start. Column: a byte, and one more for the end of a word.
    Cell: the next state (-1: none) and what the arc adds to the word's number.
    """
    register: dict[tuple, int] = {}
    states: list[tuple] = []

    def settle(node: list) -> int:
        key = tuple(node)
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    path: list[list] = [[]]  # arcs of the states along the last word, the deepest one last
    last = b""
    for word in [*words, None]:
        same = 0
        if word is not None:
            limit = min(len(word), len(last))
            while same < limit and word[same] == last[same]:
                same += 1
        while len(path) > same + 1:
            node = settle(path.pop())
            path[-1].append((last[len(path) - 1], node))
        if word is not None:
            path += [[] for _ in word[same:]]
            path[-1].append((256, -1))
            last = word
    root = settle(path[0])
    table = np.full((len(states), 257, 2), -1, np.int32)
    sizes: list[int] = []
    for state, arcs in enumerate(states):  # targets come before their sources
        total = 0
        for byte, target in sorted(arcs, key=lambda arc: (arc[0] != 256, arc[0])):
            table[state, byte] = max(target, 0), total
            total += sizes[target] if byte != 256 else 1
        sizes.append(total)
    order = np.r_[root, np.delete(np.arange(len(states)), root)]
    place = np.argsort(order).astype(np.int32)
    table = table[order]
    table[..., 0] = np.where(table[..., 0] >= 0, place[table[..., 0]], -1)
    return table


def find_words(table: np.ndarray, columns: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of each word, or -1 if the automaton doesn't hold it. columns: where each byte stands in the table."""
    found, live = np.full(len(starts), -1), np.arange(len(starts))
    state, number, at = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), starts
    while len(live):
        over = at == ends[live]
        last = table[state[over], columns[256]]
        found[live[over]] = np.where(last[:, 0] >= 0, number[over] + last[:, 1], -1)
        live, state, number, at = live[~over], state[~over], number[~over], at[~over]
        step = table[state, columns[data[at]]]
        on = step[:, 0] >= 0
        live, state, number, at = live[on], step[on, 0].astype(np.int64), number[on] + step[on, 1], at[on] + 1
    return found


def _distinct(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, index, inverse, counts = np.unique(Spans(data).hash(starts, ends), return_index=True, return_inverse=True, return_counts=True)
    return index, inverse, counts


def _count(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for _, _, data, offsets in pieces(batch.column(0)):
                starts, ends, _, _ = vocabulary.value.words(data, offsets)
                index, _, counts = _distinct(data, starts, ends)
                lengths = (ends - starts)[index]
                cuts = np.r_[0, np.cumsum(lengths)].astype(np.int32)
                words = pa.Array.from_buffers(pa.binary(), len(index), [None, pa.py_buffer(cuts), pa.py_buffer(data[ragged(starts[index], lengths)])])
                held.append(pa.table({"word": words, "n": counts}))
            if held:
                summed = pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).select(["word", "n_sum"])
                yield from summed.rename_columns(["word", "n"]).combine_chunks().to_batches()
    return run


class Memory:
    """Ids of words that a task has merged before."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._at, self._counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int64)

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words, and where each word's begin in them, and their number."""
        if len(self._hashes) > REMEMBERED:
            self._forget()
        hashes, index, inverse = np.unique(Spans(data).hash(starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self._hashes)
        new[inside] = self._hashes[place[inside]] != hashes[inside]
        merged, counts = self._vocabulary.merge(data, starts[index[new]], ends[index[new]])
        self._hashes = np.insert(self._hashes, place[new], hashes[new])
        self._at = np.insert(self._at, place[new], len(self._ids) + np.cumsum(counts) - counts)
        self._counts = np.insert(self._counts, place[new], counts)
        self._ids = np.concatenate([self._ids, merged])
        place = (place + np.cumsum(new) - new)[inverse]
        return self._ids, self._at[place], self._counts[place]


def _encode(vocabulary, lexicon, name: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(vocabulary.value)
        if name:
            table, (columns, known, known_counts) = np.load(SparkFiles.get(name), mmap_mode="r"), lexicon.value
            known_at = np.cumsum(known_counts) - known_counts
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(1)):
                starts, ends, first, added = vocabulary.value.words(data, offsets)
                at, counts = added.copy(), np.ones(len(starts), np.int64)
                places = [np.arange(vocabulary.value.size)]  # an added token's id stands for itself
                new = np.flatnonzero(added < 0)
                if name:
                    place = find_words(table, columns, data, starts, ends)
                    old = np.flatnonzero((place >= 0) & (added < 0))
                    at[old], counts[old] = len(places[0]) + known_at[place[old]], known_counts[place[old]]
                    places.append(known)
                    new = np.flatnonzero((place < 0) & (added < 0))
                merged, merged_at, counts[new] = memory.ids(data, starts[new], ends[new])
                at[new] = sum(map(len, places)) + merged_at
                ids = np.concatenate([*places, merged]).astype("<u4")[ragged(at, counts)]
                cuts = (4 * np.r_[0, np.cumsum(counts)][first]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])], ["doc_id", "ids"])
    return run


def _decode(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = vocabulary.value.lengths
        at = np.cumsum(lengths) - lengths
        for batch in batches:
            texts = []
            for packed in batch.column(1):
                ids = np.frombuffer(packed.as_buffer() if packed.is_valid else b"", "<u4")
                texts.append(vocabulary.value.bytes[ragged(at[ids], lengths[ids])].tobytes().decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
    return run


def frequent_words(documents: DataFrame, vocabulary, most: int) -> list[bytes]:
    """The most frequent words of the texts, sorted; about as many as asked for, and never many more."""
    counted = documents.select(F.col("text").cast("string")).mapInArrow(_count(vocabulary), "word binary, n bigint")
    words = (counted.where(F.length("word") <= LEXICON_BYTES).groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
             .select("word", F.floor(4 * F.log2("n")).alias("level")).persist(StorageLevel.DISK_ONLY))
    try:
        room, share, level = most, 0.0, 0
        for level, n in sorted(words.groupBy("level").count().collect(), reverse=True):
            share, room = min(1.0, room / n), room - n
            if room <= 0:
                break
        drawn = F.pmod(F.hash("word"), F.lit(1 << 16)) < int(share * (1 << 16))
        return sorted(bytes(r[0]) for r in words.where((F.col("level") > level) | ((F.col("level") == level) & drawn)).select("word").collect())
    finally:
        words.unpersist()


def _compile(documents: DataFrame, made: Vocabulary, vocabulary, lexicon_words: int) -> tuple:
    """Send a lexicon to all tasks; returns its broadcast part and the name of its table's file."""
    context = documents.sparkSession.sparkContext
    frequent = frequent_words(documents, vocabulary, lexicon_words)
    joined, lengths = np.frombuffer(b"".join(frequent), np.uint8), np.array([len(w) for w in frequent], np.int64)
    ends = np.cumsum(lengths)
    ids, counts = made.merge(joined, ends - lengths, ends)
    table = compile_words(frequent)
    used = np.flatnonzero((table[..., 0] >= 0).any(0))
    columns = np.full(257, len(used))  # bytes that no word holds share an empty column
    columns[used] = np.arange(len(used))
    folder = tempfile.TemporaryDirectory()
    atexit.register(folder.cleanup)
    name = folder.name.rpartition("/")[2] + ".npy"
    np.save(f"{folder.name}/{name}", np.concatenate([table[:, used], np.full((len(table), 1, 2), -1, np.int32)], 1))
    context.addFile(f"{folder.name}/{name}")
    return context.broadcast((columns, ids, np.append(counts, 0))), name


def _encoder(documents: DataFrame, tokenizer_file: str, lexicon_words: int) -> tuple:
    """The vocabulary, sent to all tasks, and the function with which tasks encode."""
    made = Vocabulary(tokenizer_file)
    vocabulary = documents.sparkSession.sparkContext.broadcast(made)
    lexicon, name = _compile(documents, made, vocabulary, lexicon_words) if lexicon_words else (None, None)
    return vocabulary, _encode(vocabulary, lexicon, name)


def encode(documents: DataFrame, tokenizer_file: str, lexicon_words: int = 1 << 16) -> DataFrame:
    """Token ids of each document's text: doc_id and ids, packed as little-endian 32-bit integers.

    tokenizer_file: a byte-level BPE vocabulary in the tokenizers library's JSON format, on
    the machine that starts the job. lexicon_words: how many of the corpus's most frequent
    words are compiled; it bounds memory and doesn't change ids. With 0, the texts are read only
    once, and tasks remember the words that they have merged. Other columns are ignored.
    A null or empty text has no ids. The name of an added token in a text becomes its id.
    """
    _, encoder = _encoder(documents, tokenizer_file, lexicon_words)
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(encoder, "doc_id bigint, ids binary")


def encode_and_decode(documents: DataFrame, tokenizer_file: str, lexicon_words: int = 1 << 16) -> DataFrame:
    """What `decode` makes of the result of `encode`: doc_id, ids and the text that they stand for.

    A task does both in one Python worker. Two steps in a row would start two for each core.
    """
    vocabulary, encoder = _encoder(documents, tokenizer_file, lexicon_words)
    decoder = _decode(vocabulary)
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: decoder(encoder(batches)), "doc_id bigint, ids binary, text string")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The texts that packed ids stand for: doc_id, ids and text. Null ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))
    return encoded.select("doc_id", "ids").mapInArrow(_decode(vocabulary), "doc_id bigint, ids binary, text string")
