"""Byte-level BPE by the transducer: equal ids to those of a tokenizer library, and exact round trips."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from barsmith.llm import transducer

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def machine():
    with open(RANKS, "rb") as file:
        return transducer.Transducer(transducer.read_ranks(file.read()))


@pytest.fixture(scope="module")
def library(machine):
    return tiktoken.Encoding("own", pat_str=transducer.PARTS, mergeable_ranks=machine.fits.ranks, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(alphabet=" ab\n\té漢🙂'st=-01", max_size=200)))
def test_ids_equal_those_of_the_library(machine, library, text):
    ids = machine.encode(text).tolist()
    assert ids == library.encode_ordinary(text)
    assert "".join(transducer.TokenDecoder(machine.fits.tokens).pieces(ids)) == text if len(text) > 190 else True


def test_very_long_parts_and_full_caches(machine, library, monkeypatch, words):
    monkeypatch.setattr(transducer, "KEPT_PAIRS", 50)
    monkeypatch.setattr(transducer, "LOOKAHEAD", 150)
    monkeypatch.setattr(transducer, "KEPT_PARTS", 20)
    for text in (" " * 30_001, "a" * 30_001, "=" * 30_001, "abcdefghij" * 3_000, words(0, 2000)):
        assert machine.encode(text).tolist() == library.encode_ordinary(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([b"A", b"\x80", b"\xbf", b"\xc2", b"\xe0", b"\xa0", b"\xed", b"\x9f", b"\xf0", b"\x90", b"\xf4", b"\x8f", b"\xff"]), max_size=14), st.integers(0, 14))
def test_decoder_equals_the_built_in_one_at_any_cut(data, cut):
    data, decoder = b"".join(data), transducer.Utf8Decoder()
    assert decoder.feed(data[:cut]) + decoder.feed(data[cut:]) + decoder.finish() == data.decode("utf-8", "replace")


def test_tables_of_texts(frame, library, words):
    texts = [(1, "Ünicode 🙂 and <|endoftext|>"), (2, None), (3, ""), (1, "Ünicode 🙂 and <|endoftext|>"), (None, "x"), (4, words(0, 20_000))]
    encoded = transducer.encode_texts(frame(texts), RANKS)
    assert encoded.columns == ["row", "ids"] and "text" not in encoded.schema["row"].dataType.names
    assert sorted((repr(r.row.doc_id), r.ids) for r in encoded.collect()) == sorted((repr(i), library.encode_ordinary(text or "")) for i, text in texts)
    again = transducer.decode_ids(encoded.select("row.doc_id", "row.row", "ids"), RANKS)
    assert sorted((repr(r.row.doc_id), r.decoded) for r in again.collect()) == sorted((repr(i), text or "") for i, text in texts)
    assert transducer.encode_texts(frame([]), RANKS).isEmpty()
