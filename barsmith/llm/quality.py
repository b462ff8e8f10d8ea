"""Document quality from a conditional random field that labels every line good or bad.

A line is described by what does not depend on its language: shares of capitals, digits and
symbols, repeated words, lengths, and the same facts of its neighbours. The field is trained on
documents labelled as a whole, whose lines all take the document's label. A document's quality is
the mean probability of a good line, weighted by line length and calibrated on the training rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm import crf
from barsmith.llm.frames import text_bytes, whole_rows

TRAINING_DOCUMENTS = 6000
KEEP_FROM = 0.3

_CLASSES = {"capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#$%&*+<=>@[]\\^_`{}~/", "bar": b"|", "shout": b"!?", "stop": b".,;:"}
_FEATURES = len(_CLASSES) * 2 + 6
FEATURES = 3 * _FEATURES + 3


def _lines(text: bytes) -> list[bytes]:
    """Stripped lines that are not empty; a text without any counts as one empty line."""
    return [line for line in map(bytes.strip, text.split(b"\n")) if line] or [b""]


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, the number of lines of each text, and the size of each line."""
    lines = [_lines(text) for text in texts]
    counts = np.array([len(x) for x in lines], np.int64)
    flat = [line for group in lines for line in group]
    size = np.array([len(x) for x in flat], np.int64) + 1
    code = np.frombuffer(b"\n".join(flat) + b"\n", np.uint8)
    firsts = np.cumsum(size) - size
    own = np.zeros((len(flat), _FEATURES), np.float32)
    for number, members in enumerate(_CLASSES.values()):
        member = np.zeros(256, np.uint8)
        member[list(members)] = 1
        share = np.add.reduceat(member[code], firsts, dtype=np.int64) / size
        own[:, 2 * number], own[:, 2 * number + 1] = share, share > 0.08
    words = [line.split() for line in flat]
    n_words = np.array([len(x) for x in words]) + 1e-3
    distinct = np.array([len(set(x)) for x in words]) / n_words
    at = 2 * len(_CLASSES)
    own[:, at:] = np.column_stack([distinct, (distinct < 0.5) & (n_words > 8), np.log1p(n_words) / 5, np.minimum(size / (n_words + 1), 20) / 10, n_words < 4, size <= 1])
    starts, ends = np.zeros(len(flat), bool), np.zeros(len(flat), bool)
    last = np.cumsum(counts) - 1
    starts[last - counts + 1] = ends[last] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[starts], after[ends] = 0, 0
    return np.column_stack([own, before, after, starts, ends, np.ones(len(flat))]).astype(np.float32), counts, size


@dataclass
class QualityModel:
    """The trained field, and the slope and offset that turn a document's mean into a probability."""

    chain: crf.ChainModel
    slope: float
    offset: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        features, counts, size = line_features(texts)
        return 1 / (1 + np.exp(-self.slope * good_share(self.chain, features, counts, size) - self.offset))


def good_share(chain: crf.ChainModel, features: np.ndarray, counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Log odds of the length-weighted mean probability of a good line, for each document."""
    good = chain.marginals(features, counts)[:, 1] * size
    firsts = np.cumsum(counts) - counts
    share = np.clip(np.add.reduceat(good, firsts) / np.add.reduceat(size, firsts), 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _calibrated(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on one value, by Newton steps."""
    rows, weights = np.column_stack([values, np.ones(len(values))]), np.zeros(2)
    for _ in range(25):
        found = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - found) - 0.1 * weights
        weights = weights + np.linalg.solve((rows * (found * (1 - found))[:, None]).T @ rows + 0.1 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def train_quality(documents: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
                  doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and a 0/1 column; rows with a null in either are left out. Without
    both labels among the rows there is nothing to learn, and every document scores 0.5.
    """
    chosen = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna().where("label in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_documents)
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").toArrow()
    truth = np.array(rows["label"].to_pylist(), np.int64)
    if len(set(truth.tolist())) < 2:
        return QualityModel(crf.ChainModel(np.zeros((FEATURES, 2)), np.zeros((2, 2))), 0.0, 0.0)
    features, counts, size = line_features(text_bytes(rows["text"]))
    chain = crf.train(features, counts, np.repeat(truth, counts))
    return QualityModel(chain, *_calibrated(good_share(chain, features, counts, size), truth))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Each document as struct ``row`` with its ``score``, the probability of good quality.

    Only the text counts. Null and empty texts score as one empty line.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                scores = model.score(text_bytes(part.column("row").field(text)))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(scores, pa.float64())], ["row", "score"])

    rows = whole_rows(documents).select("row", F.lit(0.0).alias("score"))
    return rows.mapInArrow(score, rows.schema)


def drop_low_quality(documents: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM, text: str = "text") -> DataFrame:
    """The documents that score at least ``keep_from``, with their own columns."""
    return score_quality(documents, model, text).where(F.col("score") >= keep_from).select("row.*")
