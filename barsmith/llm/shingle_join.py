"""Jaccard join of documents on word shingles, by grouped prefixes.

All shingles are ordered from rare to common. Two documents that are similar enough share one of
their first shingles in that order, so only those prefixes are compared. Shingles that no other
document has cannot be shared: they take up places in the prefix but need no index entry, and most
documents drop out because their whole prefix is their own.

Documents with the same set of shingles form one class, and classes of equal size and prefix form
one group. The index holds groups; pairs of groups are filtered by size and place, and only those that
remain are expanded to their classes for the exact comparison.

How common a shingle is must be known over all documents. Batches of documents send their shingles,
packed as arrays, to buckets by hash; each bucket answers with those that several classes hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.components import connected
from barsmith.llm.frames import buckets_for, by_bucket, mixed, stored, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
BATCH_SHINGLES = 1_000_000
BUCKET_SHINGLES = 2_000_000
CACHED_WORDS = 500_000

_PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, kept for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: bytes, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle."""
    words = text.lower().split()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(codes))
    if not width:
        return codes
    total = np.full(len(codes) - width + 1, width, np.uint64)
    for at in range(width):
        total = mixed(total + codes[at: at + len(total)]) if size > len(_PRIMES) else total + codes[at: at + len(total)] * _PRIMES[at]
    return np.unique(mixed(total))


_PACKED = "batch long, bucket int, shingles binary, holders binary, doc_ids array<long>, classes array<binary>, class_of array<int>, sizes array<int>"


def _packed(size: int, buckets: int):
    """Rows of shingles by bucket, and one row for each batch that says which documents it holds.

    Documents of a batch with equal sets are one class; ``holders`` are positions of classes.
    """
    hashes = WordHashes()

    def batch_rows(number: int, doc_ids: list, sets: list[np.ndarray]) -> Iterator[dict]:
        position: dict[bytes, int] = {}
        distinct, class_of = [], []
        for members in sets:
            if not len(members):
                class_of.append(None)
                continue
            name = xxhash.xxh3_128_digest(members.tobytes())
            if name not in position:
                position[name] = len(position)
                distinct.append(members)
            class_of.append(position[name])
        sizes = [len(x) for x in distinct]
        yield {"batch": number, "bucket": -1 - number % buckets, "doc_ids": doc_ids, "classes": list(position), "class_of": class_of, "sizes": sizes}
        if distinct:
            keys, holders = np.concatenate(distinct), np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
            for bucket, rows in by_bucket(keys, buckets):
                yield {"batch": number, "bucket": bucket, "shingles": keys[rows].tobytes(), "holders": holders[rows].tobytes()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("batch", pa.int64()), ("bucket", pa.int32()), ("shingles", pa.binary()), ("holders", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                            ("classes", pa.list_(pa.binary())), ("class_of", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32()))])
        number = TaskContext.get().partitionId() << 32
        doc_ids, sets, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                sets.append(shingles(text, hashes, size))
                held += len(sets[-1]) + 1
                if held >= BATCH_SHINGLES:
                    yield pa.RecordBatch.from_pylist(list(batch_rows(number, doc_ids, sets)), schema)
                    number, doc_ids, sets, held = number + 1, [], [], 0
        if sets:
            yield pa.RecordBatch.from_pylist(list(batch_rows(number, doc_ids, sets)), schema)

    return pack


def _shared(group: pa.Table) -> pa.Table:
    """The shingles of one bucket that several classes hold, with how many do; other rows pass."""
    if group["bucket"][0].as_py() < 0:
        return group
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    first = np.r_[True, np.diff(keys[order]) != 0]
    run = np.cumsum(first) - 1
    count = np.empty(len(keys), np.uint32)
    count[order] = np.bincount(run)[run]
    rows, at = [], 0
    for row in group.select(["batch", "bucket", "holders"]).to_pylist():
        holders = np.frombuffer(row["holders"], np.uint32)
        held = count[at: at + len(holders)]
        several = np.nonzero(held > 1)[0]
        if len(several):
            # Three columns of numbers in one: shingle, holder, and how many classes hold the shingle.
            rows.append(row | {"shingles": keys[at: at + len(holders)][several].tobytes(), "holders": np.stack([holders[several], held[several]]).tobytes()})
        at += len(holders)
    return pa.Table.from_pylist(rows, group.schema)


def prefix_length(size: int, similarity: int) -> int:
    """How many first shingles must hold one that a similar enough set shares."""
    return size + (-similarity * size) // 100 + 1


def _prefixes(similarity: int):
    """For each class of a batch whose prefix holds shared shingles: the prefix, and all shared shingles."""

    def select(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        head = next(row for row in rows if row["classes"] is not None)
        parts = [row for row in rows if row["classes"] is None]
        out = []
        if parts:
            keys = np.concatenate([np.frombuffer(row["shingles"], np.uint64) for row in parts])
            holders, counts = np.concatenate([np.frombuffer(row["holders"], np.uint32).reshape(2, -1) for row in parts], axis=1)
            order = np.lexsort((keys, counts, holders))
            keys, holders = keys[order].astype(np.int64), holders[order]
            cuts = np.searchsorted(holders, np.arange(len(head["classes"]) + 1))
            for at, (name, size) in enumerate(zip(head["classes"], head["sizes"], strict=True)):
                shared = keys[cuts[at]: cuts[at + 1]]
                own = size - len(shared)
                prefix = prefix_length(size, similarity) - own
                if prefix > 0:
                    named = xxhash.xxh3_128_digest(np.r_[size, own, shared[:prefix]].astype(np.int64).tobytes())
                    out.append({"class": name, "group": named, "size": size, "own": own, "prefix": shared[:prefix], "shared": shared})
        return pa.Table.from_pylist(out, pa.schema([("class", pa.binary()), ("group", pa.binary()), ("size", pa.int32()), ("own", pa.int32()), ("prefix", pa.list_(pa.int64())), ("shared", pa.list_(pa.int64()))]))

    return select


def jaccard_components(documents: DataFrame, similarity: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents link when their sets share at least ``similarity`` percent of all their shingles;
    ``component_id`` is the smallest id that links lead to. A null, empty or blank text has no
    shingles and links with nothing, copies of it included. Repeated rows stay repeated.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = buckets_for(size // 6, BUCKET_SHINGLES)
    packed = rows.mapInArrow(_packed(shingle_words, buckets), _PACKED)
    packed = stored(packed.groupBy("bucket").applyInArrow(_shared, _PACKED), "shingles")

    listed = packed.where("bucket < 0").select(F.explode(F.arrays_zip("doc_ids", "class_of")).alias("row"), "classes", "sizes")
    listed = listed.select("row.doc_ids", F.get("classes", F.col("row.class_of")).alias("class"), F.coalesce(F.get("sizes", F.col("row.class_of")), F.lit(0)).cast("long").alias("n_shingles"))
    listed = listed.withColumnRenamed("doc_ids", "doc_id")

    classes = packed.groupBy("batch").applyInArrow(_prefixes(similarity), "class binary, group binary, size int, own int, prefix array<long>, shared array<long>")
    classes = stored(classes.dropDuplicates(["class"]), "prefixes")
    groups = _similar_classes(classes, similarity)

    smallest = listed.dropna(subset=["class"]).groupBy("class").agg(F.min("doc_id").alias("smallest"))
    roots = smallest.join(groups.withColumnRenamed("item", "class"), "class", "left").select("class", "smallest", F.coalesce("root", "class").alias("root"))
    roots = stored(roots, "classes")
    reached = roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_class = roots.join(reached, "root").select("class", "component_id")
    return listed.join(by_class, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _similar_classes(classes: DataFrame, similarity: int) -> DataFrame:
    """Connected components of similar classes, as ``item, root``.

    The index holds each group once for each shingle of its prefix, however many classes are in it. Size and place
    are the same for all of a group, so pairs of groups are filtered before any class is looked at. At first
    only the hub of each shingle, one class of the group that can share most of itself, meets the classes of the other groups. Groups that
    this leaves in different components are then paired with each other, and their classes compared across components.
    """
    groups = classes.groupBy("group").agg(*(F.first(name).alias(name) for name in ("size", "own", "prefix")), F.min("class").alias("leader"), F.count("*").alias("members"))
    # The place of a shingle in a set's order bounds how many shingles two sets can still share.
    postings = groups.select("group", "leader", "members", "size", "own", F.posexplode("prefix").alias("place", "key"))
    info = F.struct((F.col("own") / F.col("size")).alias("own"), "size", (F.col("size") - F.col("own") - F.col("place")).alias("left"))
    postings = postings.select("key", "group", "leader", "members", info.alias("info"))
    members = classes.select("group", "class")

    def enough(common: Column, one: Column, other: Column) -> Column:
        return 100 * common >= similarity * (one + other - common)

    def may_link(one: Column, other: Column) -> Column:
        return enough(F.least(one["left"], other["left"]), one["size"], other["size"])

    def verify(pairs: DataFrame) -> DataFrame:
        sets = classes.select("class", "size", "shared")
        pairs = pairs.join(sets.toDF("a", "a_size", "a_shared"), "a").join(sets.toDF("b", "b_size", "b_shared"), "b")
        return pairs.where(enough(F.size(F.array_intersect("a_shared", "b_shared")), F.col("a_size"), F.col("b_size"))).select("a", "b")

    def ordered(one: str, other: str) -> tuple[Column, Column]:
        return F.least(one, other).alias("a"), F.greatest(one, other).alias("b")

    # The original of many near copies has few shingles that are rarer than theirs, so most of it can be shared; a short part of it has, too.
    central = F.struct(F.col("info.left") / F.col("info.size"), "info.size", "leader")
    hubs = postings.groupBy("key").agg(F.max_by(F.struct("info", "leader"), central).alias("hub"), F.sum("members").alias("classes")).where("classes > 1")
    met = postings.join(hubs, "key").where(may_link(F.col("info"), F.col("hub.info")) & ((F.col("leader") != F.col("hub.leader")) | (F.col("members") > 1)))
    met = met.select("group", F.col("hub.leader").alias("hub")).distinct()
    linked = connected(verify(met.join(members, "group").where("class <> hub").select(*ordered("class", "hub")).distinct()))

    rooted = members.join(linked.withColumnRenamed("item", "class"), "class", "left").select("group", "class", F.coalesce("root", "class").alias("root"))
    spans = rooted.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    spread = postings.select("key", "group", "info").join(spans, "group")
    apart = spread.groupBy("key").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least <> most").select("key")
    spread = stored(spread.join(apart, "key"), "postings")
    other = spread.select("key", *(F.col(name).alias(f"other_{name}") for name in ("group", "info", "low", "high")))
    split = F.least("low", "other_low") != F.greatest("high", "other_high")
    pairs = spread.join(other, "key").where((F.col("group") <= F.col("other_group")) & split & may_link(F.col("info"), F.col("other_info"))).select("group", "other_group").distinct()
    pairs = pairs.join(rooted, "group").join(rooted.toDF("other_group", "other_class", "other_root"), "other_group").where("root <> other_root")
    rest = stored(verify(pairs.select(*ordered("class", "other_class")).distinct()), "links")
    if rest.isEmpty():
        return linked
    return connected(linked.select(F.col("item").alias("a"), F.col("root").alias("b")).unionByName(rest))


def first_of_each_component(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents whose id is the smallest of their component, with their own columns.

    Rows that repeat an id all stay or all go; documents without an id or any words stay.
    """
    found = jaccard_components(documents, doc_id=doc_id, text=text, **options)
    others = stored(found.where("component_id <> doc_id").select(F.col("doc_id").alias("dropped")).distinct(), "copies")
    return documents.join(others, F.col(f"`{doc_id}`") == F.col("dropped"), "left_anti")
