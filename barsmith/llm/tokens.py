"""Byte-level BPE ids for whole texts, from a public tokenizer file.

The tokenizer splits a text before every space that a word follows and encodes the parts
independently, and most parts repeat. Each Python worker therefore keeps the ids of parts it has
seen and encodes only new ones. Texts with a space between other white space, where that split does
not hold, and texts that spell a special token are encoded whole.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_PARTS = 500_000
SEQUENCE_TOKENS = 2048
END_ID = 0

# The pattern by which byte-level BPE vocabularies of this kind split a text.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONE_SPACE = re.compile(r"\s (?!\S)").search


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by bytes: its file writes bytes that do not print as characters from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + n): b for n, b in enumerate(rest)}
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PartIds(dict):
    """Ids of text parts as little-endian unsigned 32-bit numbers; a key stands without its leading space."""

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = {token: rank for token, rank in json.loads(model)["model"]["vocab"].items() if token not in self.special}
        self.parts = tiktoken.Encoding("parts", pat_str=_PATTERN, mergeable_ranks=_byte_ranks(ranks), special_tokens={})

    def __missing__(self, part: str) -> bytes:
        if len(self) >= CACHED_PARTS:
            self.clear()
        ids = self[part] = _packed(self.parts.encode_ordinary(" " + part))
        return ids

    def encode(self, text: str) -> bytes:
        if _LONE_SPACE(text) or any(token in text for token in self.special):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *parts = text.split(" ")
        return _packed(self.parts.encode_ordinary(first)) + b"".join(map(self.__getitem__, parts))


_models: dict[str, PartIds] = {}  # one for each tokenizer a worker has used


def _pieces(model: str, length: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _models:
            _models[model] = PartIds(model)
        ids_of = _models[model]
        end = _packed([end_id])
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                at, piece, start, size, ids = [], [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    encoded = ids_of.encode(text or "") + end
                    total, begin, number = len(encoded) // 4, 0, 0
                    stop = total % length or length  # the first piece takes what is left over
                    while begin < total:
                        at.append(row)
                        piece.append(number)
                        start.append(begin)
                        size.append(stop - begin)
                        ids.append(encoded[4 * begin: 4 * stop])
                        begin, stop, number = stop, stop + length, number + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return cut


def token_pieces(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each document and an end id, cut into pieces of at most ``length``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Only documents longer than ``length`` are
    cut; their first piece may be shorter, the others are full. A null or empty text is the end id
    alone. The tokenizer file is read here, as executors may not see it, and sent with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_pieces(model, length, end_id), f"doc_id {kind}, piece int, start long, length long, ids binary")
