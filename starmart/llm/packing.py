"""Pack documents into training sequences of a fixed length, as few as possible.

Documents longer than a sequence are cut; all other pieces are placed whole. Pieces are
dealt to groups of bounded size. Each group starts from a best fit and then improves it by
local search: pieces move from the emptiest sequence into gaps of others, or trade places
with smaller ones there. Every exchange raises the sum of squared fills, so that sequences
fill up at the expense of one that ends up empty. The emptiest sequences of all groups are
taken apart and packed again together, until one group holds them.
"""

from __future__ import annotations

import heapq
import uuid
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import checkpoint_root

#: Pieces that one task packs together.
GROUP_PIECES = 1 << 16
#: Share of a group's sequences, the emptiest, whose pieces are packed again with those of other groups.
REPACKED = 1 / 16
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def cut_documents(encoded: DataFrame, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of at most `capacity` tokens: doc_id, piece, start, length, ids_crc32 and ids.

    encoded: doc_id and ids, packed as little-endian 32-bit integers; null counts as no ids. end_id is added to each
    document. Only documents that are too long are cut; then all pieces but the first are full.
    """
    mark = F.lit(bytearray(int(end_id).to_bytes(4, "little")))
    ended = encoded.select("doc_id", F.concat(F.coalesce("ids", F.lit(bytearray())), mark).alias("_ids"))
    length = (F.length("_ids") / 4).cast("bigint")
    counted = ended.select("doc_id", "_ids", F.ceil(length / capacity).cast("int").alias("_n"), length.alias("_length"))
    first = F.col("_length") - (F.col("_n") - 1).cast("bigint") * capacity

    def piece(number):
        start = F.when(number == 0, 0).otherwise(first + (number - 1).cast("bigint") * capacity)
        size = F.when(number == 0, first).otherwise(capacity)
        ids = F.substring("_ids", (4 * start + 1).cast("int"), (4 * size).cast("int"))
        return F.struct(number.alias("piece"), start.cast("bigint").alias("start"), size.cast("bigint").alias("length"), F.crc32(ids).alias("ids_crc32"), ids.alias("ids"))

    return counted.select("doc_id", F.inline(F.transform(F.sequence(F.lit(0), F.col("_n") - 1), piece)))


def fewest(sizes: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below."""
    count = np.bincount(sizes, minlength=capacity + 1)
    total, below, weight = count.sum(), np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * np.arange(capacity + 1))]
    k = np.arange(capacity // 2 + 1)  # pieces smaller than k can't be told apart from padding
    alone, large = total - below[capacity - k + 1], below[capacity - k + 1] - below[capacity // 2 + 1]
    room = large * capacity - (weight[capacity - k + 1] - weight[capacity // 2 + 1])
    return int((alone + large + np.maximum(0, -((room - (weight[capacity // 2 + 1] - weight[k])) // capacity))).max())


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, when each, the largest first, goes where it leaves the least room."""
    place, used = np.zeros(len(sizes), np.int64), 0
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit g: there is a gap of g
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = some >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            place[i] = gaps[gap].pop()
            if not gaps[gap]:
                some ^= 1 << gap
        else:
            gap, place[i], used = capacity, used, used + 1
        if gap > size:
            gaps[gap - size].append(int(place[i]))
            some |= 1 << gap - size
    return place


def exchange(sizes: np.ndarray, place: np.ndarray, capacity: int) -> np.ndarray:
    """Fill up sequences, the fullest first, with pieces of emptier ones; returns the new places.

    A piece moves over, or trades places with one or two that are smaller together.
    Every time the exchange is made that leaves the least room.
    """
    place, size_of = place.tolist(), sizes.tolist()
    held: list[set[int]] = [set() for _ in range(max(place, default=-1) + 1)]
    for i, b in enumerate(place):
        held[b].add(i)
    fill = [sum(size_of[i] for i in items) for items in held]
    queue = [(-f, b) for b, f in enumerate(fill) if f < capacity]
    heapq.heapify(queue)
    waiting = {b for _, b in queue}
    offered: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # of each size: piece and sequence, some outdated
    for _, b in sorted(queue):
        for i in held[b]:
            offered[size_of[i]].append((i, b))
    some = sum(1 << size for size, items in enumerate(offered) if items)

    def largest(limit: int) -> int:
        """The largest size up to `limit` that a waiting sequence holds, or 0."""
        nonlocal some
        while found := (some & (2 << limit) - 1).bit_length() - 1:
            if found < 0:
                return 0
            while offered[found]:
                i, b = offered[found][-1]
                if place[i] == b and b in waiting:
                    return found
                offered[found].pop()
            some ^= 1 << found
        return 0

    while queue:
        known, b = heapq.heappop(queue)
        if fill[b] != -known:  # it has given pieces away since
            if fill[b]:
                heapq.heappush(queue, (-fill[b], b))
            continue
        waiting.discard(b)
        while fill[b] < capacity:
            gap, kinds = capacity - fill[b], {size_of[i]: i for i in held[b]}
            gain, size, back = largest(gap), 0, ()
            size = gain
            leaving = [(a, (i,)) for a, i in kinds.items()]
            leaving += [(a + c, (i, j)) for (a, i), (c, j) in combinations(kinds.items(), 2)]
            for total, items in leaving:
                if gain == gap:
                    break
                found = largest(min(capacity, total + gap))
                if found - total > gain:
                    gain, size, back = found - total, found, items
            if not gain:
                break
            i, other = offered[size].pop()
            for j, source, target in [(i, other, b), *((j, b, other) for j in back)]:
                held[source].discard(j)
                held[target].add(j)
                place[j] = target
            for j in back:
                offered[size_of[j]].append((j, other))
                some |= 1 << size_of[j]
            fill[b] += gain
            fill[other] -= gain
    return np.array(place, np.int64)


def pack(sizes: np.ndarray, capacity: int, patience: int = 4) -> np.ndarray:
    """The sequence of each piece. patience: the search ends after so many rounds without a sequence less."""
    sizes = np.asarray(sizes, np.int64)
    best = place = best_fit(sizes, capacity)
    used, least, idle = len(np.unique(place)), fewest(sizes, capacity), 0
    while used > least and idle < patience:
        place = exchange(sizes, place, capacity)
        loose = np.flatnonzero(np.bincount(place, sizes)[place] < capacity)
        place[loose] = place.max() + 1 + best_fit(sizes[loose], capacity)
        place = np.unique(place, return_inverse=True)[1]
        idle += 1
        if place.max() + 1 < used:
            best, used, idle = place, place.max() + 1, 0
    return np.unique(best, return_inverse=True)[1]


def _pack_group(capacity: int, turn: int, last: bool):
    def run(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        place = pack(sizes, capacity)
        order = np.argsort(place, kind="stable")
        fill = np.bincount(place, sizes).astype(np.int64)
        before = np.cumsum(sizes[order]) - sizes[order]
        offset = before - np.repeat((np.cumsum(fill) - fill), np.bincount(place))
        again = np.zeros(len(fill), bool)
        if not last:
            again[np.argsort(fill, kind="stable")[: max(1, int(len(fill) * REPACKED))]] = True
            again &= fill < capacity
        number = (turn << 56) + (table["_group"][0].as_py() << 24) + place[order]
        made = table.drop_columns(["_group"]).take(order)
        return made.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset)).append_column("_again", pa.array(again[place[order]]))
    return run


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place pieces (doc_id, piece, start, length, ids_crc32) in sequences: adds sequence_id and offset.

    Each sequence is filled from offset 0 without gaps. Repeated rows are packed as often as they occur.
    Intermediate tables lie in the checkpoint folder.
    """
    spark = pieces.sparkSession
    folder = f"{checkpoint_root(spark)}/packing-{uuid.uuid4().hex}"
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces.select(*columns).write.parquet(f"{folder}/pieces")
    pool, placed, turn = spark.read.parquet(f"{folder}/pieces"), None, 0
    while True:
        groups = max(1, -(-pool.count() // group_pieces))
        dealt = pool.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        dealt.groupBy("_group").applyInArrow(_pack_group(capacity, turn, groups == 1), f"{PLACED}, _again boolean").write.parquet(f"{folder}/{turn}")
        done = spark.read.parquet(f"{folder}/{turn}")
        kept = done.where("not _again").drop("_again")
        placed = kept if placed is None else placed.unionByName(kept)
        if groups == 1:
            return placed
        pool, turn = done.where("_again").select(*columns), turn + 1


def build_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids. pieces: from `cut_documents`, each (doc_id, piece) once."""
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order, F.lit(bytearray()), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.groupBy("sequence_id").agg(joined.alias("ids"))
