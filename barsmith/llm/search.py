"""Exact top-k inner products by MaxScore over inverted lists.

Every batch of vectors is one shard. It keeps two lists for each dimension, one of how far values
lie above the shard's smallest and one of how far they lie below its largest, so that whatever the
sign of a query's component, a list adds only non-negative parts to a constant. The most that a
list can add bounds it. Lists whose bounds together cannot lift a vector over the query's current
k-th score are non-essential: they produce no candidates, and are probed only for candidates that
can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.frames import buckets_for

BLOCK_BYTES = 16_000_000  # queries that one pass sends to the executors
SHARD_ROWS = 10_000


def _matrix(values: pa.ListArray, width: int = 0) -> np.ndarray:
    """Rows of whole numbers; shorter vectors are filled up with zeros."""
    lengths = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(values), max(width, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
    return out


class Shard:
    """Inverted lists of one batch of vectors."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low, self.high = values.min(axis=0), values.max(axis=0)
        self.lists: dict[tuple[int, bool], tuple[np.ndarray, np.ndarray]] = {}

    def postings(self, dimension: int, rising: bool) -> tuple[np.ndarray, np.ndarray]:
        """Vectors whose value differs from the shard's smallest (or largest), and by how much."""
        if (dimension, rising) not in self.lists:
            column = self.values[:, dimension]
            impact = column - self.low[dimension] if rising else self.high[dimension] - column
            members = np.nonzero(impact)[0]
            self.lists[dimension, rising] = members, impact[members]
        return self.lists[dimension, rising]

    def top(self, query_id: int, query: np.ndarray, k: int, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores that may be among the query's ``k`` best; ``least`` is its k-th score so far."""
        rising, weight = query > 0, np.abs(query)
        constant = int(np.where(rising, self.low, self.high) @ query)
        bounds = weight * (self.high - self.low)
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0) + constant  # most that remains before each list
        essential = len(order) if least is None else int(np.count_nonzero(rest[:-1] >= least))
        partial = np.zeros(len(self.ids), np.int64)
        for dimension in order[:essential]:
            members, impact = self.postings(dimension, bool(rising[dimension]))
            partial[members] += weight[dimension] * impact
        # Where the other lists cannot lift a vector to the k-th score, one in no essential list cannot reach it.
        candidates = np.nonzero((partial > 0 if least is not None and rest[essential] < least else True) & (self.ids != query_id))[0]
        for at in range(essential, len(order)):
            candidates = candidates[partial[candidates] + rest[at] >= least]
            column, dimension = self.values[candidates, order[at]], order[at]
            partial[candidates] += weight[dimension] * (column - self.low[dimension] if rising[dimension] else self.high[dimension] - column)
        return self.ids[candidates], partial[candidates] + constant


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", values: str = "values", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, never the query's own row.

    Both inputs have a long id and an array of whole numbers. Ties go to the smaller id. Rows with
    a null id, array or component take no part; missing components of shorter vectors count as 0.
    Queries are sent to the vectors in blocks of at most about ``block_bytes``, a pass for each.
    Returns ``query_id, rank, vec_id, score``.
    """

    def whole(frame: DataFrame) -> DataFrame:
        frame = frame.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(values).cast("array<long>").alias("values")).dropna()
        return frame.where(~F.exists("values", lambda x: x.isNull()))

    def search(block: pa.Table):
        query_ids = block["vec_id"].to_numpy()
        asked = _matrix(block["values"].combine_chunks())

        def shard_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [(np.empty(0, np.int64),) * 2 for _ in query_ids]
            for batch in (b.slice(at, SHARD_ROWS) for b in batches for at in range(0, len(b), SHARD_ROWS)):
                rows = _matrix(batch.column("values"), asked.shape[1])
                shard = Shard(batch.column("vec_id").to_numpy(), rows)
                for number, (query_id, query) in enumerate(zip(query_ids, asked, strict=True)):
                    ids, scores = best[number]
                    found = shard.top(query_id, np.pad(query, (0, rows.shape[1] - len(query))), k, scores[-1] if len(ids) == k else None)
                    best[number] = _best(np.append(ids, found[0]), np.append(scores, found[1]), k)
            columns = np.repeat(query_ids, [len(ids) for ids, _ in best]), *map(np.concatenate, zip(*best, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "vec_id", "score"])

        return shard_results

    vectors, queries = whole(vectors), whole(queries)
    size = queries.agg(F.sum(8 * F.size("values") + 8)).first()[0] or 0
    blocks, found = buckets_for(size, block_bytes), None
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        part = vectors.mapInArrow(search(block), "query_id long, vec_id long, score long") if len(block) else None
        found = part if found is None else found.unionByName(part) if part is not None else found
    if found is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
