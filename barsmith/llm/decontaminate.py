"""Benchmark decontamination with suffix arrays over the training texts.

Every batch of documents is one shard. Its words become numbers, and the suffixes that start with
benchmark words are sorted into a suffix array. Each benchmark suffix is then looked up by binary
search, which gives all places where its next ``window`` words stand in the shard; neighbouring
places on the same diagonal join into the longest verbatim match. Only the benchmark travels: it
is sent to the executors in blocks of a bounded size, one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.frames import buckets_for, text_bytes, whole_rows

WINDOW = 10
BLOCK_BYTES = 32_000_000  # benchmark text that one pass sends to the executors
SHARD_WORDS = 2_000_000

# Every byte that is not part of a word becomes a space, and A-Z become a-z.
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_FOLD = bytes(b if b in _WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

_MATCH = "array<struct<item_id:string,start:int,length:int>>"


def words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of digits, ASCII letters and non-ASCII characters."""
    return text.translate(_FOLD).split()


class TestSuffixes:
    """The suffixes of one block of benchmark items, cut to the window, with where they come from."""

    __test__ = False

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.codes: dict[bytes, int] = {}
        keys, ends, item_of, start_of, width_of = [], [], [], [], []
        self.item_ids = [item_id for item_id, _ in items]
        for number, (_, text) in enumerate(items):
            codes = [self.codes.setdefault(word, len(self.codes) + 1) for word in words(text)]
            width = min(window, len(codes))
            for start in range(len(codes) - width + 1 if codes else 0):
                key = np.array(codes[start: start + width], ">u4").tobytes()
                keys.append(key)
                ends.append(key + b"\xff" * 4 * (window - width) or key)
                item_of.append(number)
                start_of.append(start)
                width_of.append(width)
        kind = f"S{4 * window}"
        self.keys, self.ends = np.array(keys, kind), np.array(ends, kind)
        self.item_of, self.start_of, self.width_of = (np.array(x, np.int64) for x in (item_of, start_of, width_of))
        self.shortest = int(self.width_of.min()) if width_of else 0

    def find(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All (document, first word, item, length) of longest verbatim matches in one shard."""
        none = (np.empty(0, np.int64),) * 4
        if not len(self.keys) or not any(texts):
            return none
        lengths = np.array([len(x) for x in texts]) + self.window  # zeros part the documents
        firsts = np.cumsum(lengths) - lengths
        codes = np.zeros(int(lengths.sum()) + self.window, ">u4")  # big-endian, so that bytes sort as numbers
        get = self.codes.get
        for first, text in zip(firsts, texts, strict=True):
            codes[first: first + len(text)] = [get(word, 0) for word in text]
        # A suffix can only match if its first words are all known: count the unknown ones before each place.
        unknown = np.concatenate([[0], np.cumsum(codes == 0)])
        suffixes = np.nonzero(unknown[self.shortest:] == unknown[: len(unknown) - self.shortest])[0]
        if not len(suffixes):
            return none
        suffixes = suffixes[suffixes + self.window <= len(codes)]
        heads = codes[suffixes[:, None] + np.arange(self.window)].view(self.keys.dtype).ravel()
        order = np.argsort(heads, kind="stable")
        suffixes, heads = suffixes[order], heads[order]
        low, high = np.searchsorted(heads, self.keys, "left"), np.searchsorted(heads, self.ends, "right")
        found = np.nonzero(high > low)[0]
        if not len(found):
            return none
        count = (high - low)[found]
        test = np.repeat(found, count)
        place = suffixes[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[found], count)]
        # Hits one word apart in both texts lie on one diagonal and form one longer match.
        item, diagonal = self.item_of[test], place - self.start_of[test]
        order = np.lexsort((place, diagonal, item))
        item, diagonal, place, width = item[order], diagonal[order], place[order], self.width_of[test][order]
        new = np.r_[True, (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (place[1:] != place[:-1] + 1)]
        begin = np.nonzero(new)[0]
        end = np.r_[begin[1:], len(new)] - 1
        document = np.searchsorted(firsts, place[begin], "right") - 1
        return document, place[begin] - firsts[document], item[begin], place[end] + width[end] - place[begin]


def _covered(matches: list[dict]) -> int:
    """Words inside at least one match."""
    total = reach = 0
    for start, end in sorted((m["start"], m["start"] + m["length"]) for m in matches):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def _search(suffixes: TestSuffixes, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shards(batch: pa.RecordBatch) -> Iterator[tuple[int, list[list[bytes]]]]:
        shard, size, first = [], 0, 0
        for number, value in enumerate(text_bytes(batch.column("row").field(text))):
            shard.append(words(value))
            size += len(shard[-1])
            if size >= SHARD_WORDS:
                yield first, shard
                shard, size, first = [], 0, number + 1
        yield first, shard

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [value or [] for value in batch.column("matches").to_pylist()]
            n_words = []
            for first, shard in shards(batch):
                n_words += [len(x) for x in shard]
                for document, start, item, length in zip(*suffixes.find(shard), strict=True):
                    matches[first + document].append({"item_id": suffixes.item_ids[item], "start": start, "length": length})
            columns = [
                batch.column("row"),
                pa.array(n_words, pa.int64()),
                pa.array([_covered(x) for x in matches], pa.int64()),
                pa.array(matches, batch.schema.field("matches").type),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_hit", "matches"])

    return search


def find_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document as struct ``row`` with ``n_words``, ``n_hit`` and its longest verbatim ``matches``.

    A match is at least ``window`` words of a benchmark item, or all of a shorter item. Null and
    empty texts have no words and match nothing; items with a null id or text are left out; items
    that share an id count as one item. Every row of ``documents`` gives one row, copies included.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")).dropna()
    size = items.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    blocks = buckets_for(size, block_bytes)
    found = whole_rows(documents).select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                                         F.expr(f"cast(array() as {_MATCH})").alias("matches"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        suffixes = TestSuffixes([(x.id, bytes(x.text)) for x in part], window)
        found = found.mapInArrow(_search(suffixes, text), found.schema)
    return found


def item_list(matches: str = "matches") -> F.Column:
    """The distinct ids of matched items, sorted as strings."""
    return F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item_id"])))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark match, with their own columns."""
    return find_matches(documents, benchmark, **options).where("n_hit = 0").select("row.*")
