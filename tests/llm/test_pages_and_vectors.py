"""Operators on web pages and vectors, against brute force, exact round trips and held-out pages."""

import hashlib
import random

import numpy as np
import pytest

from barsmith.llm import captures, main_text, search
from barsmith.llm.labelled_layouts import labelled_pages
from barsmith.llm.page_blocks import leaf_blocks


@pytest.fixture(scope="module")
def extractor():
    return main_text.train_extractor(labelled_pages())


def test_blocks_of_broken_markup():
    page = "<nav><a href='>'>Menu</a></nav><p>One &amp; two<br>three <b>four<p>five <!-- no --> six<script>var t='</p>';</script><li>x&am<div class=ad>Buy"
    blocks = leaf_blocks(page)
    assert [block.text for block in blocks] == ["Menu", "One & two three four", "five six", "x&am", "Buy"]
    assert blocks[0].linked == 4 and leaf_blocks("") == [] and leaf_blocks("<div>" * 5000 + "deep")[0].text == "deep"


def test_end_tags_close_elements_at_any_depth():
    blocks = leaf_blocks("<div><nav>" + "<a href='/'>" * 1000 + "Menu</nav><p>Text</div><p>Rest")
    plain = leaf_blocks("<div><nav><a href='/'>Menu</a></nav><p>Text</div><p>Rest")
    assert blocks == plain and [block.linked for block in blocks] == [4, 0, 0]


def test_extractor_on_held_out_layouts(extractor):
    right = total = 0
    for page, main in labelled_pages(150, seed=99):
        kept = {block.text for block in leaf_blocks(main)}
        found = set(main_text.main_texts([page], extractor)[0].split("\n"))
        for block in leaf_blocks(page):
            right += (block.text in found) == (block.text in kept)
            total += 1
    assert right / total > 0.95


def test_main_text(frame, extractor):
    page = "<html><nav><a href='/'>Home</a> <a href='/b'>More</a></nav><article><h1>Title</h1><p>First  text\nof the page.</p><p>Second part of it, with more.</article><footer>&copy; site</footer>"
    pages = frame([(1, page), (2, None), (3, ""), (4, "<p></p>"), (1, page)])
    got = [(row.row.doc_id, row.main_text) for row in main_text.extract_main_text(pages, extractor, "text").collect()]
    text = "Title\nFirst text of the page.\nSecond part of it, with more."
    assert sorted(got) == [(1, text), (1, text), (2, ""), (3, ""), (4, "")]


def test_top_k_equals_brute_force(frame):
    rng = random.Random(2)
    vectors = [(number, [rng.randint(-3, 3) if rng.random() < 0.6 else 0 for _ in range(6)]) for number in range(400)] + [(500, None), (501, [1, None]), (None, [1]), (502, [5, 5]), (503, [])]
    table = frame(vectors, "vec_id long, values array<long>")
    found = search.top_k(table, table.where("vec_id % 50 = 0 or vec_id = 502"), 7, block_bytes=200).toPandas()
    whole = {i: np.array([*v, *[0] * (6 - len(v))]) for i, v in vectors if i is not None and v is not None and None not in v}
    queries = [i for i in whole if i % 50 == 0 or i == 502]
    assert set(found["query_id"]) == set(queries)
    for query in queries:
        best = sorted((-int(whole[query] @ other), i) for i, other in whole.items() if i != query)[:7]
        rows = found[found["query_id"] == query].sort_values("rank")
        assert [(-score, i) for score, i in zip(rows["score"], rows["vec_id"])] == best and list(rows["rank"]) == list(range(1, 8))
    assert search.top_k(table, table.limit(0), 3).isEmpty()


@pytest.mark.parametrize("shard_rows", [1, 2, 3, 50])
def test_top_k_over_shards_of_few_and_of_equal_rows(frame, monkeypatch, shard_rows):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    rng = random.Random(shard_rows)
    kinds = [[rng.randint(-2, 2) for _ in range(3)] for _ in range(5)]
    vectors = [(number, kinds[number // 7 % 5] if number % 3 else [number, 0, 1]) for number in range(90)]
    found = search.top_k(frame(vectors, "vec_id long, values array<long>").coalesce(1), frame(vectors[::9], "vec_id long, values array<long>"), 4).collect()
    score = lambda one, other: sum(a * b for a, b in zip(one, other, strict=True))
    expected = {(i, rank, other, -low) for i, v in vectors[::9] for rank, (low, other) in enumerate(sorted((-score(v, w), j) for j, w in vectors if j != i)[:4], 1)}
    assert {tuple(row) for row in found} == expected


def test_archives_round_trip(spark, frame, scratch_dir):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 9
    pages = [(5, "http://www.b.example/x?q=1", long), (2, "http://b.example/a b\n", long), (9, None, long), (1, "http://a.example/", "tiny"), (3, "http://a.example/", "tiny"), (4, "::", None), (7, "http://[", ""), (5, "http://b.example/x?q=1", long)]
    path = f"{scratch_dir}/archives"
    captures.write_archives(frame(pages, "page_id long, url string, html string"), path, archive_bytes=2000)
    index = captures.capture_index(spark, path, range_entries=3).collect()
    assert [(row.url_key, row.captured_at, row.page_id) for row in index] == sorted((row.url_key, row.captured_at, row.page_id) for row in index)
    expected = sorted((i, len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest(), "revisit" if html == long and i != 2 else "response", 2 if html == long and i != 2 else -1) for i, _, html in pages)
    assert sorted((row.page_id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to or -1) for row in index) == expected


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for count in range(9):
        runs = [sorted((str(rng.randint(0, 9)), "", rng.randint(0, 9), "", "", None, 0, "", "f", number, 0) for _ in range(rng.randint(0, 6))) for number in range(count)]
        assert list(captures.LoserTree(runs)) == sorted((entry for run in runs for entry in run), key=captures._order)
