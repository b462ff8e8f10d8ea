"""Leaked credentials in texts, found with SQL functions alone.

Clear patterns are reported wherever they stand. Credentials that come in parts are linked: an
identifier, a secret and an endpoint near each other are what someone needs to log in somewhere.
Parts that are too weak to report alone, such as a user name, a short password, an opaque string or
an address, are reported only if the parts that complete them lie within the same scope. An address
with a password in it holds all parts itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCOPE = 200  # code points that may lie between parts of one credential

_SET = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# In order of report where two spans start together: kind, pattern, shortest length of a group.
CLEAR = (
    ("assign", _SET + "([A-Za-z0-9+/_.=-]+)", (2, 12)),
    ("access", r"AKIA[A-Z0-9]{14,}", None),
    ("hex", r"[0-9a-f]{16,}", None),
)
WEAK = (
    ("identifier", r"""(?i)\b(?:client_?id|account|user(?:_?name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}|(?<=://)[^\s"'<>/?#:@]+(?=@)""", None),
    ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}+", None),
    ("endpoint", r"""(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""", None),
    ("short", _SET + r"""[^\s"'<>,;&]+""", None),
    ("userinfo", r"""(?<=://)[^\s"'<>/?#:@]*:[^\s"'<>/?#]+(?=@)""", None),
)
_KINDS = [kind for kind, _, _ in CLEAR + WEAK]
_BLOCK = 2000
_FAR = 1 << 30  # further than any text is long


def _running(items: str, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state before each item of an array column; ``step`` leads from a state and an item to the next state.

    An array that grows is copied at every step, so states are gathered in blocks of bounded size.
    """
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_BLOCK)), lambda at: F.slice(items, at, F.lit(_BLOCK)))

    def follow(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.get(states, F.size(states) - 1), item)))

    def fill(done: Column, block: Column) -> Column:
        start = F.coalesce(F.get(F.get(done, F.size(done) - 1), F.lit(_BLOCK)), zero)
        return F.concat(done, F.array(F.aggregate(block, F.array(start), follow)))

    filled = F.aggregate(blocks, F.slice(F.array(F.array(zero)), 1, 0), fill)
    return F.flatten(F.transform(filled, lambda states: F.slice(states, F.lit(1), F.size(states) - 1)))


def _pieces(text: str, matches: str, pattern: str, shortest: tuple[int, int] | None) -> Column:
    """Length of each match and of the text between it and the one before, and whether the match counts."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))

    def piece(match: Column, gap: Column) -> Column:
        counts = F.length(F.regexp_extract(match, pattern, shortest[0])) >= shortest[1] if shortest else F.lit(True)
        return F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"), counts.alias("counts"))

    return F.zip_with(F.col(matches), gaps, piece)


def _spans(pieces: str, kind: str) -> Column:
    """Where the matches that count stand, in code points."""
    ends = _running(pieces, F.lit(0), lambda at, piece: at + piece["gap"] + piece["size"])

    def span(piece: Column, at: Column) -> Column:
        start = at + piece["gap"]
        return F.when(piece["counts"], F.struct(start.alias("start"), F.lit(_KINDS.index(kind)).alias("kind"), (start + piece["size"]).alias("end")))

    return F.array_compact(F.zip_with(F.col(pieces), ends, span))


def _is(span: Column, kinds: tuple[str, ...]) -> Column:
    return span["kind"].isin([_KINDS.index(kind) for kind in kinds])


def _with_neighbours(found: DataFrame, **groups: tuple[str, ...]) -> DataFrame:
    """Turn each of ``parts``, which are in order of their starts, into itself and what lies around it.

    For every group of kinds, ``before`` has the furthest end among earlier parts, and ``after`` the
    nearest start among later ones. One pass each way replaces a comparison of all parts with all.
    """

    def furthest(state: Column, part: Column) -> Column:
        return F.struct(*(F.when(_is(part, kinds), F.greatest(state[name], part["end"])).otherwise(state[name]).alias(name) for name, kinds in groups.items()))

    def nearest(state: Column, part: Column) -> Column:
        return F.struct(*(F.when(_is(part, kinds), part["start"]).otherwise(state[name]).alias(name) for name, kinds in groups.items()))

    found = found.withColumn("backwards", F.reverse("parts"))
    before = _running("parts", F.struct(*(F.lit(-_FAR).alias(name) for name in groups)), furthest)
    after = _running("backwards", F.struct(*(F.lit(_FAR).alias(name) for name in groups)), nearest)
    around = F.arrays_zip(F.col("parts").alias("part"), before.alias("before"), F.reverse(after).alias("after"))
    return found.withColumn("parts", around).drop("backwards")


def _near(around: Column, group: str, scope: int) -> Column:
    """Whether a part of the group lies within the scope of this one."""
    return (around["before"][group] + scope >= around["part"]["start"]) | (around["after"][group] <= around["part"]["end"] + scope)


def span_list(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, _KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def find_credentials(documents: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Each document as struct ``row`` with its credential spans, ordered by start and kind.

    ``clear_spans`` holds the clear patterns, ``spans`` also the weak parts that others complete:
    an opaque string or short password near an identifier, an identifier near a secret, and an
    endpoint near both. Name and password inside an address count as identifier and secret.
    Starts and ends count code points, ends are exclusive. Null and empty texts have no spans.
    """
    found = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    found = found.select("*", *(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern, _ in CLEAR + WEAK))
    found = found.select("row", *(_pieces("text", kind, pattern, shortest).alias(kind) for kind, pattern, shortest in CLEAR + WEAK))
    found = found.select("row", *(_spans(kind, kind).alias(kind) for kind in _KINDS))
    clear = tuple(kind for kind, _, _ in CLEAR)
    found = found.select("row", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in clear), F.array_sort(F.concat(*_KINDS)).alias("parts"))

    # A weak secret that a clear pattern has already reported is no further part.
    found = _with_neighbours(found, clear=clear)
    further = F.filter("parts", lambda x: ~(_is(x["part"], ("opaque", "short")) & _near(x, "clear", -1)))
    found = found.withColumn("parts", F.transform(further, lambda x: x["part"]))
    found = _with_neighbours(found, identifier=("access", "identifier", "userinfo"), secret=("assign", "hex", "opaque", "short", "userinfo"))

    def reported(around: Column) -> Column:
        part, by_identifier, by_secret = around["part"], _near(around, "identifier", scope), _near(around, "secret", scope)
        return (_is(part, (*clear, "userinfo")) | _is(part, ("identifier",)) & by_secret | _is(part, ("opaque", "short")) & by_identifier
                | _is(part, ("endpoint",)) & by_identifier & by_secret)

    found = found.select("row", *(f"n_{kind}" for kind in clear), F.transform(F.filter("parts", reported), lambda x: x["part"]).alias("spans"))
    return found.select("*", F.filter("spans", lambda part: _is(part, clear)).alias("clear_spans"))
