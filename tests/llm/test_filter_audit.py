"""Filter interactions against brute force over single documents."""

from itertools import permutations

from pyspark.sql import functions as F

from barsmith.llm import filter_audit


def test_orders_equal_brute_force(frame):
    documents = [(part, fails, number % 3 == 0, None if number % 5 else True) for number, (part, fails) in enumerate(
        [(part, fails) for part in ("en", None, "de") for fails in ("", "A", "B", "AB", "BC", "ABC", "C", "C", None)] * 3 + [("en", "AC")])]
    table = frame(documents, "lang string, fails string, good boolean, part boolean")
    filters = {name: F.col("fails").contains(name) for name in "ABC"}
    found = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.filter_orders(table, filters, F.col("lang"), F.col("good"), F.col("part")).collect()}
    expected = {}
    for part in ("en", "", "de"):
        own = [(fails or "", good, toxic) for lang, fails, good, toxic in documents if (lang or "") == part]
        every = {name: sum(next((step for step in order if step in fails), "") == name for order in permutations("ABC") for fails, _, _ in own) for name in "ABC"}
        for order in permutations("ABC"):
            for at, name in enumerate(order):
                before = lambda fails: any(step in fails for step in order[:at])
                gone = [document for document in own if name in document[0] and not before(document[0])]
                expected[part, "".join(order), at + 1] = (
                    sum(not before(f) and name not in f for f, _, _ in own), len(gone), sum(name in f and before(f) for f, _, _ in own), sum(f == name for f, _, _ in own),
                    sum(bool(good) for _, good, _ in gone), sum(bool(toxic) for _, _, toxic in gone), every[name])
    assert found == expected
    assert filter_audit.filter_orders(table.limit(0), filters, F.col("lang"), F.col("good"), F.col("part")).isEmpty()


def test_fields_do_not_run_over():
    removed, _ = filter_audit.outcome_integers(5)
    counts = filter_audit.unpacked((2**63 - 1) * removed[31], 5)
    assert (counts[:, 0] == 2**63 - 1).all() and not counts[:, 1:].any() and counts.shape == (120, 5)


def test_failed_filters(frame, words):
    long = words(0, 300)
    texts = [(1, long), (2, long), (2, "a # b"), (3, None), (4, ""), (None, ""), (5, "x " * 300), (6, f"{words(0, 300)} {'ABC' * 60}"), (7, "\x0bA\x1fb"), (3, None)]
    table = frame([(*row, "en") for row in texts], "doc_id long, text string, lang string")
    got = sorted((repr(r.doc_id), "".join(name[:2] for name in ("short", "repetitive", "capitals", "symbols", "copy") if r[name])) for r in filter_audit.failed_filters(table).collect())
    assert got == sorted([("1", ""), ("2", "co"), ("2", "shsy"), ("3", "sh"), ("3", "sh"), ("4", "shco"), ("None", "shco"), ("5", "re"), ("6", "ca"), ("7", "shca")])
