"""How document filters interact: what each one removes, in every order in which they could run.

A document is described by its mask, one bit for each filter that it fails. A mask decides the outcome
of every step of every order: with five filters 120 orders of 5 steps. One wide integer holds all
600 outcomes of a mask, each in a field of its own, so a part's counts for all orders come from one
sum of such integers. A field is 64 bits wide and a count of rows stays below 2**63, so no field
ever runs over into the next.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.frames import stored

FIELD_BITS = 64
WORD_GAP = r"[ \x09-\x0D]+"
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def outcome_integers(filters: int) -> tuple[list[int], list[int]]:
    """For each mask, the wide integers of the steps that remove it, and of those that would if it were still there."""
    removed, redundant = [], []
    for mask in range(1 << filters):
        gone = late = field = 0
        for order in permutations(range(filters)):
            present = True
            for step in order:
                if mask >> step & 1:
                    if present:
                        gone |= 1 << field
                    else:
                        late |= 1 << field
                    present = False
                field += FIELD_BITS
        removed.append(gone)
        redundant.append(late)
    return removed, redundant


def unpacked(total: int, filters: int) -> np.ndarray:
    """The counts in a sum of wide integers, a row for each order and a column for each step."""
    orders = len(list(permutations(range(filters))))
    return np.frombuffer(total.to_bytes(orders * filters * FIELD_BITS // 8, "little"), "<u8").astype(np.int64).reshape(orders, filters)


def filter_orders(documents: DataFrame, filters: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """Counts for each part of ``documents``, each order of ``filters`` and each step of it.

    ``filters`` maps one-letter names to conditions under which a document fails; a null condition is
    passed. ``part`` null is the empty text. Repeated rows count as often as they stand there. Of the
    documents of a part, ``kept`` are left after the step, ``removed`` go at it, ``good_lost`` and
    ``toxic_lost`` are those of them for which ``good`` or ``toxic`` holds, ``redundant`` fail its
    filter but went before, ``unique_fails`` fail no other filter, and ``shapley`` sums what the
    filter removes over all orders. An empty table gives no rows. At most 2**n rows a part (n filters)
    leave the counting by mask, so no task holds more, however large a part is.
    """
    names = list(filters)
    bits = [F.when(fails, F.lit(1 << at)).otherwise(F.lit(0)) for at, fails in enumerate(filters.values())]
    mask = sum(bits[1:], bits[0])
    times = lambda condition: F.count(F.when(condition, 1)).alias
    counted = documents.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), good.alias("good"), toxic.alias("toxic"))
    counted = counted.groupBy("part", "mask").agg(F.count("*").alias("documents"), times(F.col("good"))("good"), times(F.col("toxic"))("toxic"))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        removed_fields, redundant_fields = outcome_integers(len(names))
        totals = lambda fields, column: unpacked(sum(fields[m] * n for m, n in zip(rows["mask"].tolist(), rows[column].tolist(), strict=True)), len(names))
        removed = totals(removed_fields, "documents")
        orders = np.array(list(permutations(range(len(names)))))
        # What the last step removes fails no other filter.
        alone = np.array([removed[orders[:, -1] == at, -1][0] for at in range(len(names))])
        shapley = np.array([removed[orders == at].sum() for at in range(len(names))])
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(names[at] for at in order) for order in orders], len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": (rows["documents"].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": totals(redundant_fields, "documents").ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": totals(removed_fields, "good").ravel(),
            "toxic_lost": totals(removed_fields, "toxic").ravel(),
            "shapley": shapley[orders].ravel(),
        })

    return counted.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)


def failed_filters(documents: DataFrame) -> DataFrame:
    """Which filters each document fails: ``short``, ``repetitive``, ``capitals``, ``symbols`` and ``copy``.

    Short documents have under 200 words, repetitive ones fewer distinct words than half of all,
    those with capitals over 3 % of A to Z, those with symbols any of ``#$%&*|``. A copy has the text of
    a document with a smaller id; of rows that share the smallest id none is one, and rows without an
    id come after all others. A null text is empty. Returns ``doc_id``, ``lang`` and the five columns.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda word: word != "")
    rows = documents.select("doc_id", "lang", text.alias("text"), words.alias("words")).select(
        "doc_id", "lang",
        (F.size("words") < 200).alias("short"),
        (100 * F.size(F.array_distinct("words")).cast("long") < 50 * F.size("words").cast("long")).alias("repetitive"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long") > 3 * F.length("text").cast("long")).alias("capitals"),
        F.col("text").rlike("[#$%&*|]").alias("symbols"),
        F.unhex(F.sha2("text", 256)).alias("digest"))
    rows = stored(rows, "failed-filters")
    # Joined on text and id, a text that very many documents share spreads over all tasks.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    joined = rows.join(firsts, (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    return joined.select("doc_id", "lang", "short", "repetitive", "capitals", "symbols", F.col("first_digest").isNull().alias("copy"))
