"""Packing pieces of documents into training sequences by hierarchical best fit.

Pieces are dealt at random into groups that pack themselves by best fit, longest piece first. Bins
that no other piece could still enter are done. Of the rest each group hands up its emptiest bins,
which are packed again as items of a smaller number of groups, round after round, until one group
is left.

A group hands up a bounded number of bins. After best fit any two of its bins overfill one another,
so at most one of them is half empty, and only such bins can join bins of other groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.frames import buckets_for, stored
from barsmith.llm.tokens import SEQUENCE_TOKENS

GROUP_PIECES = 100_000
FAN_IN = 16  # groups that meet in one group of the next round, and bins that each hands up


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that still holds it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has exactly r left
    count = 0
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        fitting = rooms >> length << length
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target, count = capacity, count, count + 1
        bins[item], offsets[item] = target, capacity - room
        if room > length:
            with_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return bins, offsets


def _emptiest(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The fill of every item's bin if that bin is handed up, else 0."""
    fill = np.bincount(bins, lengths).astype(np.int64)
    chosen = np.argsort(fill, kind="stable")[:FAN_IN]
    handed = np.zeros(len(fill), np.int64)
    handed[chosen] = np.where(fill[chosen] < capacity, fill[chosen], 0)
    return handed[bins]


def _pack_pieces(capacity: int):
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit(lengths, capacity)
        return pd.DataFrame({"piece_key": group["piece_key"], "bin": (key[0] << 32) + bins, "offset": offsets,
                             "open": _emptiest(bins, lengths, capacity)})

    return pack


def _pack_bins(capacity: int):
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        items = group.groupby("bin")["fill"].first()
        names, fills = items.index.to_numpy(), items.to_numpy()
        bins, offsets = best_fit(fills, capacity)
        first = pd.Series(names).groupby(bins).transform("min").to_numpy()  # a joined bin takes its smallest name
        moved = pd.DataFrame({"bin": names, "to": first, "by": offsets, "open": _emptiest(bins, fills, capacity)})
        out = group.merge(moved, on="bin")
        return pd.DataFrame({"origin": out["origin"], "shift": out["shift"] + out["by"], "bin": out["to"], "fill": out["open"], "group": key[0]})

    return pack


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece stands in which sequence.

    A length must lie between 1 and ``capacity``; other rows, null lengths included, fail the job.
    The pieces of a sequence follow each other from 0 without gaps. Repeated rows are packed one by
    one. An empty table gives an empty one.
    """
    held = F.col(f"`{length}`").between(1, capacity)
    rows = stored(pieces.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("piece_key"),
                                F.when(held, F.col(f"`{length}`")).otherwise(F.raise_error(F.lit("a piece does not fit into a sequence"))).cast("long").alias("length")),
                  "pieces")
    groups = buckets_for(rows.count(), group_pieces)
    placed = rows.select("piece_key", "length").groupBy(F.pmod(F.xxhash64("piece_key"), F.lit(groups)).alias("group"))
    placed = stored(placed.applyInPandas(_pack_pieces(capacity), "piece_key long, bin long, offset long, open long"), "placed")

    # Bins that groups hand up: `origin` is the bin they were first packed as, `shift` where it now starts.
    rising = placed.where("open > 0").groupBy(F.col("bin")).agg(F.first("open").alias("fill"))
    rising = rising.select(F.col("bin").alias("origin"), F.lit(0).cast("long").alias("shift"), "bin", "fill", F.shiftright("bin", 32).alias("group"))
    moved = None
    while groups > 1:
        groups = -(-groups // FAN_IN)
        packed = rising.groupBy(F.floor(F.col("group") / FAN_IN).alias("group")).applyInPandas(
            _pack_bins(capacity), "origin long, shift long, bin long, fill long, group long")
        packed = stored(packed, "bins")
        done = packed if groups == 1 else packed.where("fill = 0")
        moved = done if moved is None else moved.unionByName(done)
        rising = packed.where("fill > 0")
    if moved is not None:
        moved = moved.select(F.col("origin").alias("bin"), "shift", F.col("bin").alias("to"))
        placed = placed.join(moved, "bin", "left").select(
            "piece_key", F.coalesce("to", "bin").alias("bin"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
    return rows.join(placed, "piece_key").select("row.*", F.col("bin").alias("sequence_id"), "offset")
