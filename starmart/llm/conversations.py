"""Find the beginnings that conversations share, and what storing them once would save.

Conversations form a trie: a node is a sequence of first turns, and its members are the
conversations that start with it. Each distinct conversation is a row of turn digests. Rows
are dealt to shards by order, so that a shard holds neighbouring branches, however common a
beginning is. A shard packs its branches into a double array, in which the state after a
turn is one addition away, and walks every conversation through it to sum up the nodes.

Neighbouring shards share only the nodes above their border. A conversation counts a node
as its own if the next one in order doesn't have it, so the shards' sums simply add up.
"""

from __future__ import annotations

import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import checkpoint_root

#: Bytes of a turn in a path: a digest of role and text, then the text's length.
TURN = 20
#: Members whose ids agree but for so many bits are joined into one text before a node's digest is taken.
ID_BITS = 16
#: Turns that one task holds at most, if conversations are of ordinary length.
SHARD_TURNS = 1 << 20
#: Longest conversation that may serve as a border between shards.
BORDER_TURNS = 4096

NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string, _key binary, _parent binary")


class DoubleArray:
    """A trie over sorted, distinct sequences of small integers.

    The state after label c in state s is base[s] + c, if check there names s. State 0 is the root.
    labels: all sequences, one after the other; starts and sizes: where each lies.
    """

    def __init__(self, labels: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.base, self.check = np.zeros(1, np.int64), np.array([-2])
        live, state, depth = np.flatnonzero(sizes > 0), np.zeros(int((sizes > 0).sum()), np.int64), 0
        while len(live):
            label = labels[starts[live] + depth]
            new = np.r_[True, (state[1:] != state[:-1]) | (label[1:] != label[:-1])]
            parents, children = state[new], label[new]
            first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
            self._place(parents[first], children, first, np.diff(np.append(first, len(parents))))
            state, depth = self.base[state] + label, depth + 1
            stay = sizes[live] > depth
            live, state = live[stay], state[stay]

    def _free(self, count: int) -> np.ndarray:
        """At least so many free cells."""
        free = np.flatnonzero(self.check == -1)
        if len(free) < count:
            more = count - len(free) + len(self.check) // 2
            free = np.r_[free, len(self.check) + np.arange(more)]
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))
        return free

    def _place(self, parents: np.ndarray, children: np.ndarray, first: np.ndarray, counts: np.ndarray) -> None:
        """Choose the parents' bases so that their children fall on free cells."""
        for parent, at, count in zip(parents[counts > 1], first[counts > 1], counts[counts > 1]):
            offsets = children[at : at + count] - children[at]
            free = self._free(count)
            free = free[: np.searchsorted(free, len(self.check) - offsets[-1])]
            for step in (1, count // 2, count - 1):
                free = free[self.check[free + offsets[step]] == -1]
            cell = next((int(f) for f in free[:64] if (self.check[f + offsets] == -1).all()), -1)
            if cell < 0:  # behind all others
                cell, more = len(self.check), int(offsets[-1]) + 1
                self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))
            self.base[parent] = cell - children[at]
            self.check[cell + offsets] = parent
        single = counts == 1
        cells = self._free(int(single.sum()))[: int(single.sum())]
        self.base[parents[single]] = cells - children[first[single]]
        self.check[cells] = parents[single]

    def walk(self, labels: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The state after each label of each sequence; -1 where the trie doesn't hold it."""
        states = np.full(len(labels), -1)
        live, state, depth = np.flatnonzero(sizes > 0), np.zeros(int((sizes > 0).sum()), np.int64), 0
        while len(live):
            at = starts[live] + depth
            cell = self.base[state] + labels[at]
            known = (cell >= 0) & (cell < len(self.check))
            known[known] = self.check[cell[known]] == state[known]
            states[at[known]] = cell[known]
            depth += 1
            stay = known & (sizes[live] > depth)
            live, state = live[stay], cell[stay]
        return states


def _shared(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """With how many turns each sequence and the next one begin alike."""
    shared = np.zeros(max(0, len(starts) - 1), np.int64)
    live, least, depth = np.arange(len(shared)), np.minimum(sizes[:-1], sizes[1:]), 0
    while len(live := live[least[live] > depth]):
        live = live[turns[starts[live] + depth] == turns[starts[live + 1] + depth]]
        shared[live] += 1
        depth += 1
    return shared


def _keys(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes along a path, from the root to the given depth."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for at in range(0, TURN * depth, TURN):
        digest.update(path[at : at + TURN])
        keys.append(digest.digest())
    return keys


def _sum_shard(borders):
    def run(table: pa.Table) -> pa.Table:
        shard = table["_shard"][0].as_py()
        table = table.sort_by("path")
        paths = table["path"].to_pylist()
        n, smallest = table["n"].to_numpy(), table["smallest"].to_numpy()
        following = borders.value[shard : shard + 1]  # the next shard's first path
        sizes = np.array([len(p) // TURN for p in [*paths, *following]], np.int64)
        starts = np.cumsum(sizes) - sizes
        turns = np.frombuffer(b"".join([*paths, *following]), f"S{TURN}")
        shared = np.append(_shared(turns, starts, sizes), -1)[: len(paths)]
        sizes, starts = sizes[: len(paths)], starts[: len(paths)]
        turns = turns[: sizes.sum()]
        labels = np.unique(turns, return_inverse=True)[1]
        trie = DoubleArray(labels, starts, sizes)
        states = trie.walk(labels, starts, sizes)

        owner = np.repeat(np.arange(len(paths)), sizes)
        depth = np.arange(len(turns)) - starts[owner] + 1
        chars = np.frombuffer(turns.tobytes(), np.uint8).reshape(-1, TURN)[:, -4:].copy().view(">u4")[:, 0].astype(np.int64)
        own = depth > shared[owner]

        def onwards(values: np.ndarray) -> np.ndarray:
            """Sums from each turn to the end of its conversation; then, for each conversation, the whole sum."""
            sums = np.r_[0, np.cumsum(values)]
            return np.r_[sums[(starts + sizes)[owner]] - sums[:-1], sums[starts + sizes] - sums[starts]]

        saved = np.r_[n[owner], n] * onwards(chars) - onwards(chars * own)
        at, member = np.r_[states, np.zeros(len(paths), np.int64)], np.r_[owner, np.arange(len(paths))]  # every path also passes the root
        total, children, leaves, tokens = (np.zeros(len(trie.check), np.int64) for _ in range(4))
        np.add.at(total, at, n[member])
        np.add.at(leaves, at, (shared < sizes)[member].astype(np.int64))
        np.add.at(tokens, at, saved)
        np.add.at(children, trie.check[states[own]], 1)
        least, level = np.full(len(total), np.iinfo(np.int64).max), np.zeros(len(total), np.int64)
        np.minimum.at(least, at, smallest[member])
        level[states] = depth
        ends = np.full(len(total), None, object)
        last = np.zeros(len(paths), np.int64)
        last[sizes > 0] = states[(starts + sizes - 1)[sizes > 0]]
        ends[last] = table["ends_sha256"].to_pylist()

        keys = np.full(len(total), None, object)
        edges = [(0, int(sizes[0]))] * (shard > 0) + [(len(paths) - 1, int(shared[-1]))] * len(following)
        for i, deep in edges:
            keys[np.r_[0, states[starts[i] : starts[i] + deep]]] = _keys(paths[i], deep)
        used = np.flatnonzero(trie.check != -1)
        parent = np.maximum(trie.check[used], 0)
        root = used == 0
        above = np.where(root, None, keys[parent])
        named = root | np.array([k is not None for k in above])
        return pa.table([
            pa.array(least[used]), pa.array(level[used]), pa.array(least[parent], mask=named), pa.array(total[used]), pa.array(children[used]),
            pa.array(leaves[used]), pa.array(tokens[used]), pa.array(ends[used], pa.string()), pa.array(keys[used], pa.binary()), pa.array(above, pa.binary())],
            [c.split()[0] for c in NODES.split(", ")])
    return run


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its sorted blocks of ids, of which only one is held at a time."""
    names = ["path", "n", "smallest", "ends_sha256"]
    path, n, smallest, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for found, count, least, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if found != path:
                if path is not None:
                    done.append((path, n, smallest, digest.hexdigest()))
                path, n, smallest, digest = found, count, least, hashlib.sha256(ids.encode())
            else:
                n += count
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (path, n, smallest, digest.hexdigest())], names)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as one row: conv_id and path, TURN bytes for each turn in order.

    Turns with the same number keep an order that depends only on their role and text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), turn.alias("token"))
    in_order = F.sort_array(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), "turn", "token")))
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(in_order, lambda t: t["token"]), "")).alias("path"))


def share_beginnings(paths: DataFrame, block: int = 100, most: int = 6) -> DataFrame:
    """Let conversations take over the first turns of the first conversation in their block of ids.

    Conversation c begins with the first h turns of c - c % block, where h is crc32(c) % most, and goes on with
    its own after the first h. If that conversation is absent, the first h turns are dropped.
    """
    size = (F.crc32(F.col("conv_id").cast("string")) % most * TURN).cast("int")
    heads = paths.where(F.col("conv_id") % block == 0).select(F.col("conv_id").alias("_head"), F.substring("path", 1, most * TURN).alias("_start"))
    joined = paths.withColumn("_head", F.col("conv_id") - F.col("conv_id") % block).join(heads, "_head", "left")
    taken = F.when(size > 0, F.substring("_start", F.lit(1), size))
    own = F.substring("path", size + 1, F.length("path"))
    return joined.select("conv_id", F.concat(F.coalesce(taken, F.lit(bytearray())), own).alias("path"))


def prefix_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie's nodes. paths: from `conversation_paths`, one row for each conversation.

    Returns conv_id (a node's smallest member), depth (turns), parent_conv_id, n_convs (members), n_children, n_leaves
    (nodes without children in the subtree, which includes the node), saved_tokens (characters that the subtree's
    members repeat) and ends_sha256 (a digest of the sorted ids of members that end here).

    No conversations give no nodes. A task holds whole conversations, at 20 bytes a turn. Intermediate tables
    lie in the checkpoint folder.
    """
    spark = paths.sparkSession
    folder = f"{checkpoint_root(spark)}/conversations-{uuid.uuid4().hex}"
    ids = F.sort_array(F.collect_list("conv_id"))
    blocks = (paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("block")).agg(ids.alias("ids"))
              .select("path", "block", F.size("ids").cast("bigint").alias("n"), F.col("ids")[0].alias("smallest"), F.array_join("ids", ",").alias("ids")))
    members = blocks.repartition("path").sortWithinPartitions("path", "block").drop("block")
    members.mapInArrow(_digest_members, "path binary, n bigint, smallest bigint, ends_sha256 string").write.parquet(f"{folder}/paths")
    distinct = spark.read.parquet(f"{folder}/paths")

    count, turns = distinct.agg(F.count(F.lit(1)), F.sum(F.length("path") / TURN)).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(turns or 0) // shard_turns))
    share = min(1.0, 4 * shards / max(1, count))
    drawn = distinct.where((F.length("path") <= BORDER_TURNS * TURN) & (F.pmod(F.xxhash64("path"), F.lit(1 << 32)) < int(share * (1 << 32))))
    found = sorted(bytes(r[0]) for r in drawn.select("path").collect())
    borders = spark.sparkContext.broadcast([found[i * len(found) // shards] for i in range(1, shards) if i * len(found) // shards > (i - 1) * len(found) // shards])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = [bisect_right(borders.value, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int64())], [*batch.schema.names, "_shard"])

    dealt = distinct.mapInArrow(deal, "path binary, n bigint, smallest bigint, ends_sha256 string, _shard bigint")
    dealt.groupBy("_shard").applyInArrow(_sum_shard(borders), NODES).write.parquet(f"{folder}/nodes")

    nodes = spark.read.parquet(f"{folder}/nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    upper = nodes.where("_key is not null").groupBy("_key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("_parent").alias("_parent"))
    below = nodes.where("_key is null and _parent is not null").select(*[c for c in upper.columns if c != "_key"])
    names = upper.select(F.col("_key").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = below.unionByName(upper.drop("_key")).join(names, "_parent", "left")
    columns = [c.split()[0] for c in NODES.split(", ")[:7]]
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return nodes.where("_key is null and _parent is null").select(*columns, ends).unionByName(joined.select(*columns, ends))
