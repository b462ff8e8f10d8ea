"""A hierarchical Pitman-Yor language model over whole corpora.

Every previous word is a restaurant whose dishes are the words that follow it, and all of them share
one parent restaurant over single words. A follower's occurrences sit at tables; each table is one
customer of the parent, where customers sit at tables too. How many tables a dish has is drawn by Gibbs
sampling, in the parent as in all others: each sweep draws every dish anew, given what the sweep before
left. Several chains run side by side, and the probabilities that they give a word are averaged.

Documents are packed into batches of word codes, written once. To learn what the corpus holds, each
batch sends its distinct words and word pairs to buckets by hash, and gets their totals back. So a
very common pair costs one entry for each batch, and no table of all words is held anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.frames import buckets_for, by_bucket, mixed, stored, text_bytes
from barsmith.llm.shingle_join import WordHashes

BATCH_TOKENS = 2_000_000
BUCKET_ENTRIES = 3_000_000
DISCOUNT, STRENGTH = 0.8, 2.0  # of restaurants by previous word
PARENT_DISCOUNT, PARENT_STRENGTH = 0.1, 1.0
DRAWS = 4  # chains, each of which gives one draw
SWEEPS = 2
_EXACT = 50  # customers up to which the distribution of tables is listed in full
_AT_ONCE = 200_000  # word pairs whose tables are drawn together, which bounds memory
_END = np.uint64(1)  # stands for the end of a text, and before its first word
_FIRST, _SECOND = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F)


def _thin(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of whole numbers, byte by byte, which compresses well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _wide(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])
    return values[starts], np.diff(starts, append=len(values))


_BATCH = "batch long, doc_ids array<long>, trains array<boolean>, sizes array<int>, words binary, codes binary"
_ASKED = "batch long, kind int, bucket int, keys binary, values binary"


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as codes of lower-case words; each ends with the end sign. Common words have small codes."""
    hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
    schema = pa.schema([("batch", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("trains", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())), ("words", pa.binary()), ("codes", pa.binary())])
    rows: list[tuple] = []
    parts: list[np.ndarray] = []
    held = 0

    def packed() -> pa.RecordBatch:
        words, codes, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        doc_ids, trains = zip(*rows)
        return pa.RecordBatch.from_pylist([{"batch": number, "doc_ids": doc_ids, "trains": trains, "sizes": [len(x) for x in parts], "words": words[order].tobytes(), "codes": _thin(rank[codes], 4)}], schema)

    for batch in batches:
        for doc_id, trains, text in zip(batch.column("doc_id").to_pylist(), batch.column("trains").to_pylist(), text_bytes(batch.column("text")), strict=True):
            words = text.lower().split()
            rows.append((doc_id, trains))
            parts.append(np.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), _END))
            held += len(parts[-1])
            if held >= BATCH_TOKENS:
                yield packed()
                number, held = number + 1, 0
                rows, parts = [], []
    if parts:
        yield packed()


class Batch:
    """One batch of texts, with its distinct word pairs."""

    def __init__(self, row: dict, buckets: int):
        self.number, self.doc_ids, self.sizes = row["batch"], row["doc_ids"], np.array(row["sizes"])
        self.words, self.codes = np.frombuffer(row["words"], np.uint64), _wide(row["codes"], 4).astype(np.int32)
        self.learnt, self.starts = np.array(row["trains"], bool), np.cumsum(self.sizes) - self.sizes
        self.distinct, _ = _counted(self.spots())
        self.contexts, self.followers = (self.distinct >> 32).astype(np.int32), self.distinct.astype(np.int32)
        self.pairs = mixed((self.words * _FIRST)[self.contexts] + (self.words * _SECOND)[self.followers])
        self.word_parts, self.pair_parts = list(by_bucket(self.words, buckets)), list(by_bucket(self.pairs, buckets))
        self.buckets = np.uint64(buckets)

    def spots(self) -> np.ndarray:
        """Each word with the one before it, made when needed, as these are the longest numbers of a batch."""
        spots = np.roll(self.codes, 1).astype(np.int64)
        spots[self.starts] = np.flatnonzero(self.words == _END)[0]
        spots <<= 32
        spots |= self.codes
        return spots

    def ask_counts(self) -> Iterator[dict]:
        """How often this batch has each word and each pair in documents to learn from."""
        trains = np.repeat(self.learnt, self.sizes)
        learnt, counts = _counted(self.spots()[trains])
        pair_counts = np.zeros(len(self.pairs), np.int64)
        pair_counts[np.searchsorted(self.distinct, learnt)] = counts
        yield from self.ask(WORD, np.bincount(self.codes[trains], minlength=len(self.words)))
        yield from self.ask(PAIR, pair_counts)

    def ask(self, kind: int, *values: np.ndarray) -> Iterator[dict]:
        keys, parts = (self.pairs, self.pair_parts) if kind == PAIR else (self.words, self.word_parts)
        for bucket, rows in parts:
            yield {"batch": self.number, "kind": kind, "bucket": bucket, "keys": _thin(keys[rows] // self.buckets, 6), "values": _thin(np.concatenate([value[rows] for value in values]), _WIDTH)}

    def answer(self, rows: list[dict], kind: int, column: int = 0, columns: int = 1) -> np.ndarray:
        """One of the columns of totals that came back for all words or pairs."""
        found = {row["bucket"]: row["values"] for row in rows if row["kind"] == kind}
        parts = self.pair_parts if kind == PAIR else self.word_parts
        out = np.zeros(len(self.pairs if kind == PAIR else self.words), np.int64)
        for bucket, places in parts:
            sent = np.frombuffer(found[bucket], np.uint8).reshape(-1, columns, len(places))
            out[places] = _wide(sent[:, column].tobytes(), len(sent))
        return out


WORD, PAIR, TABLES = range(3)  # of the tables, each sweep has its own kind
_WIDTH = 6  # bytes of every number that a batch sends


def _summed(seat_parent: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """Totals of every key in one bucket, sent back to each batch that asked; and totals of the bucket.

    Of the batches that hold a word pair, one is told that it owns the pair. Totals of tables are
    customers of the parent, which are seated here, where every word is met once.
    """

    def summed(group: pa.Table) -> pa.Table:
        kind = group["kind"][0].as_py()
        asked = group.to_pylist()
        keys = [_wide(row["keys"], 6) for row in asked]
        cuts = np.cumsum([0, *map(len, keys)])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sent = [_wide(row["values"], _WIDTH).reshape(-1, len(own)) for row, own in zip(asked, keys)]
        totals = [np.bincount(place, np.concatenate(values), len(distinct)).astype(np.int64) for values in zip(*sent)]
        if kind >= TABLES:
            totals += [seat_parent(distinct, followed, chain) for chain, followed in enumerate(totals[::2])]
        answers = [total[place] for total in totals]
        if kind == PAIR:
            owner = np.empty(len(distinct), np.int64)
            owner[place] = np.arange(len(place))
            answers[0] *= 2
            answers[0][owner] += 1
        # A batch gets many answers at once, so these have only as many bytes as the largest total here needs.
        width = max(1, -(-int(max(answer.max() for answer in answers)).bit_length() // 8))
        rows = [row | {"keys": b"", "values": _thin(np.concatenate([answer[a:b] for answer in answers]), width)} for row, a, b in zip(asked, cuts, cuts[1:])]
        summary = np.array([[total.sum(), np.count_nonzero(total)] for total in totals], np.int64)
        rows.append({"batch": -1, "kind": kind, "bucket": asked[0]["bucket"], "keys": b"", "values": summary.tobytes()})
        return pa.Table.from_pylist(rows, group.schema)

    return summed


def _totals(answers: DataFrame, kind: int, columns: int) -> np.ndarray:
    """Sum of each column and number of the keys that are not 0 in it, over all buckets."""
    rows = answers.where((F.col("batch") == -1) & (F.col("kind") == kind)).select("values").collect()
    return np.sum([np.zeros((columns, 2), np.int64), *(np.frombuffer(row[0], np.int64).reshape(-1, 2) for row in rows)], axis=0)


@lru_cache
def _seatings(discount: float) -> np.ndarray:
    """Logs of the weights of all ways to seat c customers of one dish at t tables (generalised Stirling numbers)."""
    logs = np.full((_EXACT + 1, _EXACT + 2), -np.inf)
    logs[1, 1] = 0
    for c in range(1, _EXACT):
        t = np.arange(1, c + 2)
        with np.errstate(divide="ignore"):
            logs[c + 1, t] = np.logaddexp(logs[c, t - 1], np.log(np.maximum(c - discount * t, 1e-300)) + logs[c, t])
    return logs


def _chances(keys: np.ndarray, number: int) -> np.ndarray:
    """Random numbers between 0 and 1 that come from the keys, so every batch that holds a key draws the same."""
    return ((mixed(keys + np.uint64(number * int(_FIRST) % 2**64)) >> np.uint64(11)).astype(float) + 0.5) / 2**53


def _normal(keys: np.ndarray, number: int) -> np.ndarray:
    return np.sqrt(-2 * np.log(_chances(keys, number))) * np.cos(2 * np.pi * _chances(keys, number + 1))


def _gamma(keys: np.ndarray, shape: np.ndarray, number: int) -> np.ndarray:
    """Gamma variables, as cubes of normal ones (Wilson and Hilferty)."""
    return shape * np.maximum(1 - 1 / (9 * shape) + _normal(keys, number) / (3 * np.sqrt(shape)), 1e-3) ** 3


def _poisson(keys: np.ndarray, mean: np.ndarray, number: int) -> np.ndarray:
    normal = _normal(keys, number)
    out = np.maximum(np.rint(mean + np.sqrt(mean) * normal + (normal**2 - 1) / 6), 0)
    rows = np.flatnonzero(mean < 30)
    chance, term, count = _chances(keys[rows], number), np.exp(-mean[rows]), 0
    out[rows] = 0
    while len(rows) and count < 150:
        chance = chance - term
        more = chance > 0
        rows, chance, term, count = rows[more], chance[more], term[more], count + 1
        out[rows] = count
        term = term * mean[rows] / count
    return out


def drawn_tables(keys: np.ndarray, customers: np.ndarray, weight: np.ndarray, discount: float, number: int) -> np.ndarray:
    """A draw of the number of tables of each dish, where each table multiplies the weight of a seating by ``weight``.

    Up to 50 customers are seated by the exact distribution. For more, its two limits are drawn from. If
    tables are few, one holds most customers: then the count is that of 50 customers at a smaller weight plus a
    Poisson variable. If they are many, the count is normal.
    """
    out = np.minimum(customers, 1)
    several = np.flatnonzero(customers > 1)
    keys, customers, weight = keys[several], customers[several], weight[several]
    chance, small, near = _chances(keys, number), np.minimum(customers, _EXACT), weight.copy()
    many = np.flatnonzero(customers > _EXACT)
    shift = (3 * discount + 1) / 2
    near[many] *= ((customers[many] - shift) / (_EXACT - shift)) ** -discount
    drawn, logs = np.ones(len(several)), _seatings(discount)
    order = np.argsort(small.astype(np.uint8), kind="stable")
    cuts = np.searchsorted(small[order], np.arange(2, _EXACT + 2))
    for c, first, last in zip(range(2, _EXACT + 1), cuts, cuts[1:]):
        rows = order[first:last]
        if len(rows):
            weights = logs[c, 1: c + 1, None] + np.arange(1, c + 1)[:, None] * np.log(near[rows])
            weights = np.cumsum(np.exp(weights - weights.max(axis=0)), axis=0)
            drawn[rows] = 1 + np.minimum((weights < chance[rows] * weights[-1]).sum(axis=0), c - 1)
    drawn[many] += _poisson(keys[many], (weight[many] - near[many]) / discount, number + 1)
    rows = many[5 * weight[many] > 2 * customers[many]]
    if len(rows):
        a, c = weight[rows], customers[rows]
        low, high = np.zeros(len(rows)), np.ones(len(rows))
        for _ in range(50):  # tables of a size that is cut off so that c customers are expected
            z = (low + high) / 2
            over = a * z * (1 - z) ** (discount - 1) > c
            low, high = np.where(over, low, z), np.where(over, z, high)
        mean = a * (1 - (1 - z) ** discount) / discount
        spread = mean - c / (1 + z * (1 - discount) / (1 - z))
        drawn[rows] = np.rint(mean + np.sqrt(np.maximum(spread, 0)) * _normal(keys[rows], number + 3))
    out[several] = np.clip(drawn, 1, customers)
    return out


def score_texts(documents: DataFrame, trains: Column, draws: int = DRAWS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, learnt from the documents for which ``trains`` is true.

    Returns ``doc_id, trains, n_tokens, n_known, train_tokens, base_score, score``: ``base_score``
    is that of single words with 0.1 added to every count, ``score`` that of the model. Perplexity
    is ``10 ** (-score / n_tokens)``. A null or empty text is its end sign alone; every row counts,
    copies included. Without training documents all words are unknown and equally likely.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(trains, F.lit(False)).alias("trains"), F.col(text).cast("string").alias("text"))
    batches = stored(rows.mapInArrow(_batches, _BATCH), "batches")
    tokens = batches.agg(F.sum(F.length("codes") / 4)).first()[0] or 0
    buckets = buckets_for(tokens, BUCKET_ENTRIES)
    schema = pa.schema([("batch", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])

    def counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in range(len(part)):
                batch = Batch(part.slice(row, 1).to_pylist()[0], buckets)
                yield pa.RecordBatch.from_pylist(list(batch.ask_counts()), schema)

    def by_batch(answers: DataFrame, work: Callable[[Batch, list[dict]], list[dict]], kind: str, out: pa.Schema) -> DataFrame:
        def joined(left: pa.Table, right: pa.Table) -> pa.Table:
            # The answers are most of what a task holds, so they are read where they are, not copied.
            found = [{"kind": kind.as_py(), "bucket": bucket.as_py(), "values": values.as_buffer()} for kind, bucket, values in zip(*(right[name] for name in ("kind", "bucket", "values")))]
            return pa.Table.from_pylist(work(Batch(left.to_pylist()[0], buckets), found) if len(left) else [], out)

        return batches.groupBy("batch").cogroup(answers.where("batch >= 0").groupBy("batch")).applyInArrow(joined, kind)

    def summed(asked: DataFrame, name: str, seat_parent=None) -> DataFrame:
        return stored(asked.groupBy("kind", "bucket").applyInArrow(_summed(seat_parent), _ASKED), name)

    counted = summed(batches.mapInArrow(counts, _ASKED), "counts")
    (n_tokens, n_words), = _totals(counted, WORD, 1).tolist()
    even = 1 / (n_words + 1)
    parents: list[np.ndarray] = []  # after each sweep, customers and tables of the parent in each chain

    def restaurants(batch: Batch, found: list[dict], words: np.ndarray, sweeps: int, chain: int) -> tuple[np.ndarray, np.ndarray]:
        """The parent's probability of each word, and the tables of its own restaurant, after some sweeps."""
        if not sweeps:
            return (words + 0.1) / (n_tokens + 0.1 * (n_words + 1)), words**0.8
        followed, opened, seated = (batch.answer(found, TABLES + sweeps - 1, column, 3 * draws) for column in (2 * chain, 2 * chain + 1, 2 * draws + chain))
        customers, tables = parents[sweeps - 1][chain]
        new = (PARENT_STRENGTH + PARENT_DISCOUNT * tables) * even
        return (followed - PARENT_DISCOUNT * seated + new) / (PARENT_STRENGTH + customers), opened

    def seated(batch: Batch, rows: np.ndarray, pairs: np.ndarray, state: tuple[np.ndarray, np.ndarray], sweep: int, chain: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """One draw of the tables of some pairs, given the state that the sweep before left; some rows at a time, with their tables.

        The weight of a new table depends on all tables of its restaurant. Given a gamma variable for
        each restaurant it doesn't, so all pairs are drawn at once.
        """
        parent, opened = state
        number = 10 * (sweep * draws + chain) + 1
        open_weight = DISCOUNT * _gamma(batch.words, opened + STRENGTH / DISCOUNT, number)
        for part in np.split(rows, range(_AT_ONCE, len(rows), _AT_ONCE)):
            yield part, drawn_tables(batch.pairs[part], pairs[part], open_weight[batch.contexts[part]] * parent[batch.followers[part]], DISCOUNT, number + 2)

    answers = counted
    for sweep in range(SWEEPS):
        def ask_tables(batch: Batch, found: list[dict], sweep: int = sweep) -> list[dict]:
            """Tables of the pairs that this batch owns, by follower and by restaurant."""
            words, pairs = batch.answer(found, WORD), batch.answer(found, PAIR)
            own = np.flatnonzero((pairs & 1 == 1) & (pairs > 1))
            values = []
            for chain in range(draws):
                opened = np.zeros((2, len(batch.words)), np.int64)
                for part, tables in seated(batch, own, pairs >> 1, restaurants(batch, found, words, sweep, chain), sweep, chain):
                    for total, side in zip(opened, (batch.followers, batch.contexts)):
                        total += np.bincount(side[part], tables, len(total)).astype(np.int64)
                values += list(opened)
            return list(batch.ask(TABLES + sweep, *values))

        before = [tables for _, tables in parents[-1]] if parents else [n_words] * draws

        def seat_parent(keys: np.ndarray, customers: np.ndarray, chain: int, sweep: int = sweep, before: list = before) -> np.ndarray:
            number = 10 * (sweep * draws + chain) + 7
            opened = _gamma(np.zeros(1, np.uint64), np.array([before[chain] + PARENT_STRENGTH / PARENT_DISCOUNT]), number)
            return drawn_tables(keys, customers, np.full(len(keys), PARENT_DISCOUNT * opened[0] * even), PARENT_DISCOUNT, number + 2)

        tabled = summed(by_batch(answers, ask_tables, _ASKED, schema), "tables", seat_parent)
        sums = _totals(tabled, TABLES + sweep, 3 * draws)[:, 0]
        parents.append(np.stack([sums[: 2 * draws: 2], sums[2 * draws:]], axis=1))
        answers = counted.unionByName(tabled) if sweep < SWEEPS - 1 else answers.unionByName(tabled)

    def score(batch: Batch, found: list[dict]) -> list[dict]:
        words, pairs = batch.answer(found, WORD), batch.answer(found, PAIR) >> 1
        likely = np.zeros(len(pairs))
        for chain in range(draws):
            parent, opened = restaurants(batch, found, words, SWEEPS, chain)
            for part, tables in seated(batch, np.arange(len(pairs)), pairs, restaurants(batch, found, words, SWEEPS - 1, chain), SWEEPS - 1, chain):
                context = batch.contexts[part]
                likely[part] += (pairs[part] - DISCOUNT * tables + (STRENGTH + DISCOUNT * opened[context]) * parent[batch.followers[part]]) / (STRENGTH + words[context])

        model, base = np.log10(likely / draws), np.log10((words + 0.1) / (n_tokens + 0.1 * (n_words + 1)))
        sums, spots = (np.zeros(len(batch.starts), np.int64), np.zeros(len(batch.starts)), np.zeros(len(batch.starts))), batch.spots()
        for texts in np.array_split(np.arange(len(batch.starts)), min(len(batch.starts), -(-len(spots) // _AT_ONCE))):
            first, last = batch.starts[texts[0]], batch.starts[texts[-1]] + batch.sizes[texts[-1]]
            codes, places = batch.codes[first:last], np.searchsorted(batch.distinct, spots[first:last])
            for total, values in zip(sums, ((words > 0)[codes].astype(np.int64), base[codes], model[places])):
                total[texts] = np.add.reduceat(values, batch.starts[texts] - first)
        return [{"doc_id": i, "trains": bool(t), "n_tokens": int(n), "n_known": int(k), "train_tokens": n_tokens, "base_score": float(b), "score": float(s)}
                for i, t, n, k, b, s in zip(batch.doc_ids, batch.learnt, batch.sizes, *sums)]

    out = pa.schema([("doc_id", pa.int64()), ("trains", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    return by_batch(answers, score, "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double", out)
