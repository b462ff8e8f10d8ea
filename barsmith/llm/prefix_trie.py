"""What conversations share: a trie of their turns, with counts for every node.

A prefix of a conversation is known by a key, a digest of its turns, so texts are read once and never
shuffled. Conversations are dealt to tasks by ranges of their keys, which keeps most shared beginnings
together and splits any that very many share. Each task grows a z-fast trie: compacted nodes,
found by the key at the one depth of their edge that most powers of two divide. A conversation finds
the node where it leaves the trie by a binary search over such depths, however many turns it has. At
the end every edge is expanded into its nodes, and Spark adds up what the tasks have of each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.frames import stored

KEY = 16  # bytes of a prefix's key
ROOT = bytes(KEY)
NO_ID = 2**63 - 1
TRIE_KEYS = 2_000_000  # a task hands on its trie and starts another one once it holds so many
ID_RANGE = 10_000  # ids that are joined to text in one group


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class FastTrie:
    """Compacted trie of paths; a path is the keys of all prefixes of one conversation, the empty one first.

    Node ``n`` stands for the depths after ``tops[n]`` up to ``ends[n]`` on ``paths[n]``.
    """

    def __init__(self, columns: int):
        self.handles: dict[bytes, int] = {}  # key at the two-fattest depth of a node
        self.branches: dict[bytes, int] = {}  # first key of a node
        self.tops, self.ends, self.parents, self.paths, self.sizes = [-1], [0], [-1], [ROOT], [[0]]
        self.first, self.sums = [NO_ID], [[0] * columns]
        self.keys = 0

    @staticmethod
    def key(path: bytes, depth: int) -> bytes:
        return path[KEY * depth: KEY * (depth + 1)]

    def lowest(self, path: bytes, length: int) -> int:
        """The deepest node that lies on a path as a whole, by fat binary search."""
        node, low, high = 0, 0, length
        while low < high:
            depth = two_fattest(low, high)
            found = self.handles.get(self.key(path, depth))
            if found is not None and self.ends[found] <= length and self.key(path, self.ends[found]) == self.key(self.paths[found], self.ends[found]):
                node, low = found, self.ends[found]
            else:
                high = depth - 1
        return node

    def place(self, node: int) -> None:
        path, top = self.paths[node], self.tops[node]
        self.handles[self.key(path, two_fattest(top, self.ends[node]))] = node
        self.branches[self.key(path, top + 1)] = node

    def add(self, parent: int, end: int, path: bytes, sizes: list[int]) -> int:
        for column, value in ((self.tops, self.ends[parent]), (self.ends, end), (self.parents, parent), (self.paths, path), (self.sizes, sizes),
                              (self.first, NO_ID), (self.sums, [0] * len(self.sums[0]))):
            column.append(value)
        self.place(len(self.ends) - 1)
        return len(self.ends) - 1

    def split(self, node: int, depth: int) -> int:
        """Cut a node's edge after ``depth``; returns the new upper node."""
        del self.handles[self.key(self.paths[node], two_fattest(self.tops[node], self.ends[node]))]
        upper = self.add(self.parents[node], depth, self.paths[node], self.sizes[node])
        self.tops[node], self.parents[node] = depth, upper
        self.place(node)
        return upper

    def insert(self, path: bytes, sizes: list[int], conversation: int, values: tuple[int, ...]) -> None:
        length = len(path) // KEY - 1
        node = self.lowest(path, length)
        if self.ends[node] < length and (below := self.branches.get(self.key(path, self.ends[node] + 1))) is not None:
            shared, apart = self.ends[node] + 1, min(self.ends[below], length) + 1
            while shared + 1 < apart:
                middle = (shared + apart) // 2
                same = self.key(path, middle) == self.key(self.paths[below], middle)
                shared, apart = (middle, apart) if same else (shared, middle)
            node = self.split(below, shared)
        if self.ends[node] < length:
            node = self.add(node, length, path, sizes)
        self.first[node] = min(self.first[node], conversation)
        self.sums[node] = [one + other for one, other in zip(self.sums[node], values, strict=True)]
        self.keys += length + 1

    def expanded(self, names: list[str]) -> Iterator[pa.RecordBatch]:
        """Every node of every edge, with the sums of all conversations at and below it."""
        for node in sorted(range(1, len(self.ends)), key=self.ends.__getitem__, reverse=True):
            parent = self.parents[node]
            self.first[parent] = min(self.first[parent], self.first[node])
            self.sums[parent] = [one + other for one, other in zip(self.sums[parent], self.sums[node], strict=True)]
        for at in range(0, len(self.ends), 5000):
            nodes = range(at, min(at + 5000, len(self.ends)))
            spans = [(self.paths[n], self.sizes[n], self.tops[n], self.ends[n]) for n in nodes]
            times = [end - top for _, _, top, end in spans]
            keys = lambda shift: pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), sum(times), [None, pa.py_buffer(b"".join(
                path[KEY * (top + shift): KEY * (end + shift)] if top + shift >= 0 else ROOT for path, _, top, end in spans))]).cast(pa.binary())
            columns = [keys(1), keys(0), pa.array(np.concatenate([np.arange(top + 1, end + 1, dtype=np.int64) for _, _, top, end in spans])),
                       pa.array([size for _, sizes, top, end in spans for size in (sizes[top:end] if top >= 0 else [0])], pa.int64()),
                       pa.array(np.repeat([self.first[n] for n in nodes], times), pa.int64())]
            columns += [pa.array(np.repeat([self.sums[n][c] for n in nodes], times), pa.int64()) for c in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "parent_key", "depth", "before", "conv_id", *names])


def node_sums(sequences: DataFrame, names: list[str]) -> DataFrame:
    """For every prefix of the sequences, the smallest id and the sums of ``names`` over those that begin with it."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FastTrie(len(names))
        for batch in batches:
            for path, sizes, conversation, *values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                trie.insert(path, sizes, conversation, values)
                if trie.keys > TRIE_KEYS:
                    yield from trie.expanded(names)
                    trie = FastTrie(len(names))
        if trie.keys:
            yield from trie.expanded(names)

    dealt = sequences.select("path", "sizes", "conv_id", *(F.col(name).cast("long") for name in names)).repartitionByRange("path")
    parts = dealt.mapInArrow(grow, "key binary, parent_key binary, depth long, before long, conv_id long, " + ", ".join(f"{name} long" for name in names))
    return parts.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.first("before").alias("before"),
                                    F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in names))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of all prefixes, and the bytes of text up to each of them."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns").to_pylist():
            path, size = [ROOT], [0]
            for turn in turns or ():
                path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=KEY).digest())
                size.append(size[-1] + turn["bytes"])
            paths.append(b"".join(path))
            sizes.append(size)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(sizes, pa.list_(pa.int64()))], ["conv_id", "path", "sizes"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined id texts of each key; the rows of a key follow one another."""
    key, digest = None, None
    for batch in batches:
        done = []
        for following, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if following == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = following, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``), one row each.

    A conversation's turns are ordered by ``turn``, null first, and equal ones by their content. Null
    roles and texts are empty; rows without a ``conv_id`` take no part; repeated rows are repeated turns.
    ``conversations`` may name further ones by ``conv_id``, which have no turns and end at the root.
    No conversations give no rows. A task holds 24 bytes for each turn of its conversations, never texts.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns,
    ``parent_conv_id`` the ``conv_id`` of the node one turn shorter, ``n_convs`` the conversations that
    begin so, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes without longer ones at or
    below it, ``saved_tokens`` the bytes of text that need not be read again where conversations share
    them, at or below it, and ``ends_sha256`` the SHA-256 of the ids that end there, ascending and
    joined by commas.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, KEY)
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    grouped = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    grouped = grouped.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda x: F.struct(x["digest"].alias("digest"), x["bytes"].alias("bytes"))).alias("turns"))
    if conversations is not None:
        grouped = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(grouped, "conv_id", "full")
    paths = stored(grouped.mapInArrow(_paths, "conv_id long, path binary, sizes array<long>").withColumn("key", F.expr(f"substring(path, -{KEY})")), "trie-paths")

    # Equal conversations count as one sequence with a number of copies.
    firsts = paths.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    sequences = paths.join(firsts, ["key", "conv_id"]).withColumn("bytes", F.element_at("sizes", -1))
    sequences = stored(sequences.withColumn("all_bytes", F.col("bytes") * F.col("copies")), "trie-sequences")
    # Nodes with one smallest conversation are a stretch of its path; each distinct node is in one such stretch.
    stretch = Window.partitionBy("conv_id")
    nodes = node_sums(sequences, ["copies", "all_bytes"]).withColumnRenamed("copies", "n_convs")
    nodes = stored(nodes.withColumns({"top": F.min("depth").over(stretch), "above": F.min("before").over(stretch)}), "trie-nodes")

    stretches = nodes.groupBy("conv_id").agg(F.min("above").alias("above"), F.max_by("n_convs", "depth").alias("n_last"))
    own = sequences.join(stretches, "conv_id").select("path", "sizes", "conv_id", (F.col("bytes") - F.col("above")).alias("distinct_bytes"),
                                                      (F.col("n_last") == F.col("copies")).cast("long").alias("n_leaves"))
    below = node_sums(own, ["distinct_bytes", "n_leaves"]).select("key", "distinct_bytes", "n_leaves")
    children = nodes.where("depth > 0").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    ids = paths.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ids.repartition("key").sortWithinPartitions("key", "range").select("key", "ids").mapInArrow(_digests, "key binary, ends_sha256 string")
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))

    found = nodes.join(below, "key").join(children, "key", "left").join(ends, "key", "left").join(parents, "parent_key", "left")
    read = F.col("all_bytes") - F.col("n_convs") * F.col("before")  # text from here on, of each conversation
    kept = F.col("distinct_bytes") - (F.col("before") - F.col("above"))  # text from here on, of each distinct node
    return found.select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
                        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", (read - kept).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
