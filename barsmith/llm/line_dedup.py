"""Removal of lines that repeat across documents, equal ones and ones a few edits apart.

Similar lines are found by cutting every line into one segment more than the edits allowed: whatever
the edits, one segment stays whole. Each line is filed under its own segments and looks up, for every
length it could match, the few substrings that such a segment could be. Lines that meet are compared
by a bit-parallel edit distance that follows only the diagonals within reach.

Of each group of similar lines the first in the corpus stays, and all others go. A copy of a whole
document is left with its short lines only, so near copies are best dropped as documents before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.components import linked_groups
from barsmith.llm.frames import buckets_for, by_bucket, mixed, stored, text_bytes, whole_rows

MAX_EDITS = 2
MIN_CHARS = 20  # shorter lines repeat by chance and are never removed
MIN_EDITED_CHARS = 40  # shorter lines must be equal to count as repeats
BUCKET_ENTRIES = 2_000_000
SENT_ITEMS = 1_000_000  # most line ids that are sent to all executors
_HASH_SEED = 42  # as Spark's xxhash64


def within_edits(one: str, other: str, limit: int) -> bool:
    """Whether at most ``limit`` insertions, deletions and replacements turn one text into the other.

    Bit ``limit + d`` of ``reached[e]`` says that with ``e`` edits the part of ``other`` read so far
    matches a part of ``one`` that is ``d`` characters longer.
    """
    if abs(len(one) - len(other)) > limit:
        return False
    start = 0
    while start < min(len(one), len(other)) and one[start] == other[start]:
        start += 1
    one, other = one[start:], other[start:]
    places: dict[str, int] = {}
    for place, char in enumerate(one):
        places[char] = places.get(char, 0) | 1 << (place + limit)
    band = (1 << 2 * limit + 1) - 1
    reached = [((2 << edits) - 1) << limit & band for edits in range(limit + 1)]
    for place, char in enumerate(other):
        equal = places.get(char, 0) >> place & band
        before, now = 0, 0
        for edits, state in enumerate(reached):
            now = (state & equal | before | before >> 1 | now << 1) & band
            reached[edits], before = now, state
        if not now:
            return False
    return bool(reached[limit] >> (limit + len(one) - len(other)) & 1)


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """Starts and ends that cut a length into nearly equal parts, longer ones last."""
    short, longer = divmod(length, parts)
    cuts = [part * short + max(0, part - (parts - longer)) for part in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


@lru_cache(maxsize=10_000)
def substrings(length: int, limit: int) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Start, end and hash seed of the parts by which lines of one length are found, and which are only looked up."""
    cuts, looked_up = [], []
    for part, (start, end) in enumerate(segments(length, limit + 1)):
        cuts.append((start, end, length * (limit + 1) + part))
        looked_up.append(False)
    for shorter in range(max(1, length - limit), length + 1):
        longer = length - shorter
        for part, (start, end) in enumerate(segments(shorter, limit + 1)):
            # At most `part` edits lie before the segment and at most `limit - part` after it.
            low = max(0, start - part, start + longer - (limit - part))
            high = min(length - (end - start), start + part, start + longer + limit - part)
            for at in range(low, high + 1):
                if shorter < length or at != start:
                    cuts.append((at, at + end - start, shorter * (limit + 1) + part))
                    looked_up.append(True)
    return cuts, np.array(looked_up)


def segment_keys(line: str, limit: int) -> tuple[list[int], np.ndarray]:
    """Keys a line is filed under or looks up, and which of them are only looked up."""
    cuts, looked_up = substrings(len(line), limit)
    chars = line.encode("utf-32-le")  # four bytes a character
    return [xxhash.xxh64_intdigest(chars[4 * start: 4 * end], seed) for start, end, seed in cuts], looked_up


def neighbour_parity(lines: list[str]) -> np.ndarray:
    """64 bits of each line: whether its pairs of neighbouring characters, by hash, occur an odd number of times.

    One edit changes at most four pairs, so lines within some edits differ in few bits.
    """
    chars = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    pairs = np.uint64(1) << (mixed(chars[:-1] << np.uint64(32) | chars[1:]) & np.uint64(63))
    pairs[(chars[:-1] == 10) | (chars[1:] == 10)] = 0
    sizes = np.array([len(line) + 1 for line in lines])
    return np.bitwise_xor.reduceat(np.append(pairs, np.uint64(0)), np.cumsum(sizes) - sizes)


_PACKED = "bucket int, keys binary, items binary, infos binary, parities binary"


def _line_keys(limit: int, least: int, buckets: int):
    schema = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in ("keys", "items", "infos", "parities"))])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part.slice(at, 2000) for part in batches for at in range(0, len(part), 2000)):
            distinct = {line for text in text_bytes(batch.column("text")) for line in map(bytes.strip, text.split(b"\n")) if len(line) >= least}
            lines = [line for line in map(bytes.decode, distinct) if len(line) >= least]
            if not lines:
                continue
            found, looked_up = zip(*(segment_keys(line, limit) for line in lines))
            counts = [len(x) for x in found]
            keys = np.fromiter(chain.from_iterable(found), np.uint64, sum(counts))
            infos = 2 * np.repeat([len(line) for line in lines], counts) + np.concatenate(looked_up)
            items = np.repeat(np.array([xxhash.xxh64_intdigest(line.encode(), _HASH_SEED) for line in lines], np.uint64), counts)
            parities = np.repeat(neighbour_parity(lines), counts)
            columns = {"keys": keys, "items": items, "infos": infos.astype(np.uint32), "parities": parities}
            yield pa.RecordBatch.from_pylist([{"bucket": bucket} | {name: column[rows].tobytes() for name, column in columns.items()} for bucket, rows in by_bucket(keys, buckets)], schema)

    return keys


def _meeting(group: pa.Table) -> pa.Table:
    """Entries of one bucket whose key a line is filed under and another line has as well."""
    kinds = {"keys": np.uint64, "items": np.uint64, "infos": np.uint32, "parities": np.uint64}
    keys, items, infos, parities = (np.concatenate([np.frombuffer(x, kind) for x in group[name].to_pylist()]) for name, kind in kinds.items())
    order = np.lexsort((infos, items, keys))
    new_key = np.r_[True, np.diff(keys[order]) != 0]
    new = new_key | np.r_[True, np.diff(items[order]) != 0]  # one entry for each line and key: filed before looked up
    order, run = order[new], np.cumsum(new_key[new]) - 1
    filed = np.bincount(run, infos[order] % 2 == 0)
    kept = order[(np.bincount(run)[run] > 1) & (filed[run] > 0)]
    return pa.table({"key": keys[kept].astype(np.int64), "item": items[kept].astype(np.int64), "length": (infos[kept] // 2).astype(np.int32),
                     "looked_up": infos[kept] % 2 == 1, "parity": parities[kept].astype(np.int64)})


def _sent(ids: DataFrame) -> DataFrame:
    """Send ids to all executors if they are few; otherwise a join shuffles both sides."""
    return F.broadcast(ids) if ids.count() <= SENT_ITEMS else ids


def _line(text: Column) -> Column:
    return F.btrim(text, F.lit("\t\x0b\f\r "))


def _split(documents: DataFrame) -> DataFrame:
    """Every line with its document, place, id and length."""
    lines = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("document"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", _line(F.col("line")))
    return lines.select("doc_id", "document", "place", "line", F.xxhash64("line").alias("item"), F.length("line").alias("chars"))


def similar_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_EDITED_CHARS) -> DataFrame:
    """Connected groups of lines at most ``max_edits`` apart, as ``item, root``; ``documents`` has ``doc_id, text``."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = documents.select("text").mapInArrow(_line_keys(max_edits, min_chars, buckets_for(size // 12, BUCKET_ENTRIES)), _PACKED)
    met = stored(packed.groupBy("bucket").applyInArrow(_meeting, "key long, item long, length int, looked_up boolean, parity long"), "segments")
    postings = met.select("key", "item", F.struct("looked_up", "length", "parity").alias("info"))
    texts = stored(_split(documents).join(_sent(met.select("item").distinct()), "item", "left_semi").groupBy("item").agg(F.first("line").alias("line")), "lines")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_edits(one, other, max_edits) for one, other in zip(batch.column("a_line").to_pylist(), batch.column("b_line").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def verify(pairs: DataFrame) -> DataFrame:
        return pairs.join(texts.toDF("a", "a_line"), "a").join(texts.toDF("b", "b_line"), "b").mapInArrow(compare, "a long, b long")

    def may_link(one: Column, other: Column) -> Column:
        close = (F.abs(one["length"] - other["length"]) <= max_edits) & (F.bit_count(one["parity"].bitwiseXOR(other["parity"])) <= 4 * max_edits)
        return ~(one["looked_up"] & other["looked_up"]) & close

    return linked_groups(postings, may_link, verify)


def remove_repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS, doc_id: str = "doc_id", text: str = "text", alike: DataFrame | None = None) -> DataFrame:
    """Each document as struct ``row`` with its ``cleaned`` text and ``removed_lines``.

    The first line of a group, by document id and place, stays. Lines under 20 characters always
    stay. Texts without removed lines are unchanged, null ones included. Rows that repeat an id and
    text are treated as one document and stay repeated.

    ``alike`` may name documents that are copies of others, as ``doc_id, component_id`` with the smallest
    id of each group. Copies then lose the lines that their original loses, and keep those that they share with
    it, so that they are still found as copies. No other document loses a line because a copy has it.
    """
    named = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    lines = stored(_split(named).where(F.col("chars") >= MIN_CHARS).drop("line").distinct(), "lines")
    groups = similar_lines(named, max_edits)
    lines = lines.join(groups, "item", "left").withColumn("root", F.coalesce("root", "item"))
    at = F.struct("doc_id", "document", "place")
    firsts = lines.groupBy("root").agg(F.min(at).alias("first"), F.count("*").alias("lines")).where("lines > 1").drop("lines")
    if alike is None:
        repeated = lines.join(firsts, "root").where(~at.eqNullSafe(F.col("first")))
    else:
        copies = stored(alike.where("component_id <> doc_id").distinct(), "copies")
        lines = lines.join(copies, "doc_id", "left")
        copy = F.col("component_id").isNotNull()
        firsts = lines.groupBy("root").agg(F.min(F.when(~copy, at)).alias("first"), F.count("*").alias("lines")).where("lines > 1").drop("lines")
        again = F.col("place") > F.min("place").over(Window.partitionBy("root", "doc_id", "document"))
        elsewhere = F.coalesce(F.col("first.doc_id") != F.col("component_id"), F.col("first").isNotNull())
        lines = lines.join(firsts, "root").withColumn("goes", F.when(copy, again | elsewhere).otherwise(~at.eqNullSafe(F.col("first"))))
        repeated = lines.where("goes")
    places = repeated.groupBy("document").agg(F.array_sort(F.collect_set("place")).alias("places"))
    rows = whole_rows(documents).withColumn("document", F.xxhash64(f"row.`{doc_id}`", F.col(f"row.`{text}`").cast("string")))
    rows = rows.join(places, "document", "left").withColumn("lines", F.when(F.col("places").isNotNull(), F.split(F.col(f"row.`{text}`"), "\n")))

    def between(place: Column, number: Column) -> Column:
        """The lines after one removed line and before the next."""
        following = F.coalesce(F.get("places", number), F.size("lines"))
        return F.slice("lines", place + 2, following - place - 1)

    kept = F.flatten(F.transform(F.concat(F.array(F.lit(-1)), "places"), between))
    cleaned = F.when(F.col("places").isNull(), F.col(f"row.`{text}`")).otherwise(F.array_join(kept, "\n"))
    return rows.select("row", cleaned.alias("cleaned"), F.coalesce(F.size("places"), F.lit(0)).alias("removed_lines"))
