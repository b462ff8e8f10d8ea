"""Byte-level BPE as a finite-state transducer, and its inverse.

A text's parts (words, numbers, white space) are encoded one by one. BPE would merge the whole part
again and again; the transducer reads its bytes once, from left to right. A token may begin at any
byte, so its state is the set of all beginnings of tokens that the last bytes may stand for; the
longest one names the set. Steps between such sets are worked out when a text first needs them.

Tokens are the encoding of a part exactly if each two that follow one another are the encoding of the
two together. So the bytes up to any place end in one certain token: the one that fits the token before
it. A place is certain once everything that may still begin a token leads back to it, which is never
far, as tokens are short; tokens up to there are emitted.

Ids of short parts, most of which come again and again, are kept.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEPT_PARTS, KEPT_CHARACTERS, KEPT_PAIRS = 400_000, 40, 300_000
LOOKAHEAD = 2048  # bytes of one part after which tokens that are certain are emitted
# The pattern by which byte-level BPE vocabularies of this kind split a text.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines with a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


class Steps(dict):
    """Next states, by state and byte.

    A state is the number of a beginning of tokens, 0 for the empty one, with room for a byte.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.longer: dict[int, int] = {}  # a beginning and a byte to the longer beginning
        tokens = {}
        for token, rank in ranks.items():
            state = 0
            for byte in token:
                state = self.longer.setdefault(state + byte, 256 * len(self.longer) + 256)
            tokens[state] = rank, len(token)
        self.tokens = tokens
        self.lengths = {0: 0}  # of the beginnings that texts have reached
        self.shorter = {0: 0}  # the next shorter beginning that the same bytes may stand for
        self.ending: dict[int, tuple[tuple[int, int], ...]] = {0: ()}  # tokens that may end at a state, and their lengths

    def __missing__(self, key: int) -> int:
        state, byte = key & -256, key & 255
        following = self.longer.get(key)
        if following is None:
            if not state:
                raise ValueError(f"the vocabulary has no token for the byte {byte}")
            following = self[self.shorter[state] + byte]
        elif following not in self.shorter:
            shorter = self[self.shorter[state] + byte] if state else 0
            self.lengths[following], self.shorter[following] = self.lengths[state] + 1, shorter
            own = (self.tokens[following],) if following in self.tokens else ()
            self.ending[following] = own + self.ending[shorter]
        self[key] = following
        return following


class Fits(dict):
    """Whether BPE leaves two tokens apart when they stand side by side, by ``first << 32 | second``."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.never = ranks, len(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merges = lru_cache(KEPT_PARTS)(self._merges)

    def _merges(self, token: int) -> tuple[tuple[bytes, bytes, int], ...]:
        """How BPE builds a token from its bytes: before each merge the first piece, the last one and the merge's rank."""
        pieces, steps = [bytes((byte,)) for byte in self.tokens[token]], []
        while len(pieces) > 1:
            rank, at = min((self.ranks.get(one + two, self.never), at) for at, (one, two) in enumerate(zip(pieces, pieces[1:])))
            if rank == self.never:
                raise ValueError(f"the vocabulary has no merges that make the token {self.tokens[token]!r}")
            steps.append((pieces[0], pieces[-1], rank))
            pieces[at: at + 2] = [pieces[at] + pieces[at + 1]]
        return *steps, (pieces[0], pieces[-1], self.never)

    def __missing__(self, pair: int) -> bool:
        """Both are built at once, lowest rank first and leftmost of equal ones, until touching pieces would merge."""
        left, right = iter(self.merges(pair >> 32)), iter(self.merges(pair & 0xFFFFFFFF))
        (_, one, left_rank), (two, _, right_rank) = next(left), next(right)
        apart = None
        while apart is None:
            across = self.ranks.get(one + two, self.never)
            if across < left_rank and across <= right_rank:
                apart = False
            elif left_rank > right_rank:
                two, _, right_rank = next(right)
            elif left_rank < self.never:
                _, one, left_rank = next(left)
            else:
                apart = True
        if len(self) >= KEPT_PAIRS:
            self.clear()
        self[pair] = apart
        return apart


class Transducer(dict):
    """Encodes texts by the merges that a vocabulary of ranked byte strings stands for.

    As a mapping, it holds the ids of parts encoded before, as 32-bit numbers.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.steps, self.fits = Steps(ranks), Fits(ranks)
        self.older: dict[str, bytes] = {}  # parts from before this mapping was full

    def tokens_to(self, last: list[int], place: int) -> list[int]:
        """The tokens up to a place, where ``last`` has the one that ends at each place."""
        found = []
        while place:
            found.append(last[place])
            place -= len(self.fits.tokens[last[place]])
        return found[::-1]

    def certain(self, last: list[int], state: int) -> int:
        """The last place to which everything leads back that may still begin a token."""
        places = {len(last) - 1}
        while state:
            places.add(len(last) - 1 - self.steps.lengths[state])
            state = self.steps.shorter[state]
        while len(places) > 1:
            latest = max(places)
            places.remove(latest)
            places.add(latest - len(self.fits.tokens[last[latest]]))
        return places.pop()

    def encode_part(self, part: bytes) -> bytes:
        steps, ending, fits = self.steps, self.steps.ending, self.fits
        ids, last, state = array("i"), [0], 0
        for byte in part:
            state = steps[state + byte]
            place = len(last)
            for token, length in ending[state]:
                if length == place and not ids or fits[last[place - length] << 32 | token]:
                    last.append(token)
                    break
            if place == LOOKAHEAD:
                certain = self.certain(last, state)
                ids.extend(self.tokens_to(last, certain))
                last = last[certain:]
        ids.extend(self.tokens_to(last, len(last) - 1))
        return ids.tobytes()

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            ids = self.encode_part(part.encode())
        if len(part) <= KEPT_CHARACTERS:
            if len(self) >= KEPT_PARTS:
                self.older = dict(self)
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, regex.findall(PARTS, text))), np.int32)


class Utf8Decoder:
    """Text of bytes that come in any cuts; bytes that are no UTF-8 become U+FFFD, as Python has it.

    The state is an unfinished character: its bytes so far, how many are missing, and the range in
    which the next one has to lie.
    """

    # First bytes of characters: from, to, bytes that follow, and the range of the first of those.
    LEADS = ((0xC2, 0xDF, 1, 0x80, 0xBF), (0xE0, 0xE0, 2, 0xA0, 0xBF), (0xE1, 0xEC, 2, 0x80, 0xBF), (0xED, 0xED, 2, 0x80, 0x9F), (0xEE, 0xEF, 2, 0x80, 0xBF),
             (0xF0, 0xF0, 3, 0x90, 0xBF), (0xF1, 0xF3, 3, 0x80, 0xBF), (0xF4, 0xF4, 3, 0x80, 0x8F))
    LEAD = {byte: rule[2:] for rule in LEADS for byte in range(rule[0], rule[1] + 1)}

    def __init__(self):
        self.begun, self.missing, self.low, self.high = b"", 0, 0, 0

    def feed(self, data: bytes) -> str:
        """The text that is certain after ``data``."""
        if not self.missing and data.isascii():
            return data.decode("ascii")
        out = []
        for byte in data:
            if self.missing and self.low <= byte <= self.high:
                self.begun += bytes((byte,))
                self.missing, self.low, self.high = self.missing - 1, 0x80, 0xBF
                if not self.missing:
                    out.append(self.begun.decode())
                continue
            if self.missing:
                out.append("�")
                self.missing = 0
            if byte < 0x80:
                out.append(chr(byte))
            elif byte in self.LEAD:
                self.begun, (self.missing, self.low, self.high) = bytes((byte,)), self.LEAD[byte]
            else:
                out.append("�")
        return "".join(out)

    def finish(self) -> str:
        """What an unfinished character at the end becomes."""
        unfinished, self.missing = "�" if self.missing else "", 0
        return unfinished


class TokenDecoder:
    """Text of token ids that come in any cuts; a character may be spread over several tokens."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens, self.texts = tokens, {}
        for rank, token in tokens.items():
            whole = Utf8Decoder()
            text = whole.feed(token)
            if not whole.missing and text.encode() == token:
                self.texts[rank] = text

    def pieces(self, ids: Iterable[int]) -> Iterator[str]:
        """The text, as far as each further id makes it certain."""
        decoder = Utf8Decoder()
        for token in ids:
            text = None if decoder.missing else self.texts.get(token)
            yield decoder.feed(self.tokens[token]) if text is None else text
        yield decoder.finish()


_made: dict[tuple, object] = {}  # what a worker has made of vocabularies


def _of_ranks(kind, ranks: bytes):
    if (kind, ranks) not in _made:
        vocabulary = read_ranks(ranks)
        _made[kind, ranks] = kind(vocabulary if kind is Transducer else {rank: token for token, rank in vocabulary.items()})
    return _made[kind, ranks]


def _with_column(frame: DataFrame, column: str, name: str, kind: str, convert, keep: bool) -> DataFrame:
    """The columns of ``frame`` in one column ``row``, ``column`` among them if ``keep``, and what ``convert`` makes of its values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column("row"), convert(part.column("value"))], ["row", name])

    kept = F.struct(*(F.col(f"`{each}`") for each in frame.columns if each != column or keep))
    rows = frame.select(kept.alias("row"), F.col(f"`{column}`").alias("value"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {name} {kind}")


def encode_texts(documents: DataFrame, ranks_file: str, text: str = "text", keep: bool = False) -> DataFrame:
    """Token ids of every whole text: ``ids`` is an array of numbers, and ``row`` holds the other columns.

    ``keep`` keeps the text there too. Null and empty texts have no ids. Strings of special tokens are ordinary text. The file of ranks
    is read here, as executors may not see it, and is sent with the tasks.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def encode(texts: pa.Array) -> pa.Array:
        machine = _of_ranks(Transducer, ranks)
        ids = [machine.encode(value or "") for value in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return _with_column(documents, text, "ids", "array<int>", encode, keep)


def decode_ids(encoded: DataFrame, ranks_file: str, ids: str = "ids", keep: bool = False) -> DataFrame:
    """Texts of token ids: ``decoded`` is the text, and ``row`` holds the other columns.

    ``keep`` keeps the ids there too. Null and empty arrays give an empty text, bytes that are no UTF-8 give U+FFFD, and an id that the
    vocabulary doesn't have fails.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def decode(lists: pa.Array) -> pa.Array:
        decoder = _of_ranks(TokenDecoder, ranks)
        return pa.array(["".join(decoder.pieces(values or ())) for values in lists.to_pylist()], pa.string())

    return _with_column(encoded, ids, "decoded", "string", decode, keep)
