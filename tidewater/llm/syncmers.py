"""Document fingerprints from closed syncmers.

A text of any length is read as units: its words, and single letters in scripts
that put no spaces between words.  Of every run of ``RUN`` units the hashes are compared; the
run is an anchor if its smallest hash lies at one of its two ends.  Whether a
run is an anchor depends on the run alone, so an edit elsewhere neither adds
nor removes it.  The fingerprint keeps every different anchor and where it
first occurs, so matching anchors also tell which parts of two texts correspond.

Everything is computed by Spark expressions inside each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

RUN = 4
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
UNIT = rf"[{_UNSPACED}]|[^ \x09-\x0D{_UNSPACED}]+"
#: An anchor is one 64-bit number: hash above, then a bit left 0, then the place (unit number).
PLACE_BITS = 24
HASH_SHIFT = PLACE_BITS + 1
_PLACE = (1 << PLACE_BITS) - 1


def with_anchors(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the anchors of a text column, smallest hash first.

    NULL and empty texts have none.  A text of fewer than ``RUN`` units, or
    without any anchor, has one: the hash of all its units.
    """
    return (docs
            .withColumn("_units", F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(UNIT), F.lit(0)))
            .withColumn("_units", F.expr("transform(_units, unit -> xxhash64(unit))"))
            .withColumn("_runs", F.expr(f"greatest(size(_units) - {RUN - 1}, 0)"))
            .withColumn("_found", F.expr(f"""filter(transform(slice(_units, 1, _runs), (first, i) ->
                if(least(first, get(_units, i + 3)) <= least(get(_units, i + 1), get(_units, i + 2)),
                   shiftleft(shiftright(xxhash64(first, get(_units, i + 1), get(_units, i + 2), get(_units, i + 3)), {HASH_SHIFT}), {HASH_SHIFT})
                   | (i & {_PLACE}), null)), anchor -> anchor is not null)"""))
            .withColumn("_found", F.expr(f"""sort_array(if(size(_found) > 0 or size(_units) = 0, _found,
                array(shiftleft(shiftright(xxhash64(_units), {HASH_SHIFT}), {HASH_SHIFT}))))"""))
            .withColumn(name, F.expr(f"""filter(_found, (anchor, i) -> i = 0
                or shiftright(anchor, {HASH_SHIFT}) <> shiftright(get(_found, i - 1), {HASH_SHIFT}))"""))
            .drop("_units", "_runs", "_found"))


def fingerprint(anchors: str) -> Column:
    """Anchors as text: 16 hexadecimal digits each, one after the other."""
    return F.array_join(F.transform(anchors, lambda a: F.lower(F.lpad(F.hex(a), 16, "0"))), "")


def _shared(left: str, right: str) -> str:
    """SQL for the anchors in both texts, by place: left place above, right place in the low bits.

    Both lists are sorted as one, in which equal hashes are neighbours; the free bit puts the left one first.
    """
    return f"""element_at(transform(array(sort_array(concat({left}, transform({right}, b -> b | {1 << PLACE_BITS})))), both ->
        sort_array(filter(transform(both, (a, i) -> if(shiftright(a, {HASH_SHIFT}) = shiftright(get(both, i + 1), {HASH_SHIFT}),
            shiftleft(a & {_PLACE}, {PLACE_BITS}) | (get(both, i + 1) & {_PLACE}), null)), pair -> pair is not null))), 1)"""


def likeness(left: str, right: str) -> Column:
    """Share of all anchors of two texts that both have in corresponding places, from 0 to 1.

    Places correspond if the shared anchor before or after has moved equally
    far, give or take ``RUN`` units; a single shared anchor always counts.
    Two texts without anchors are alike.
    """
    moved = lambda pair: f"(shiftright({pair}, {PLACE_BITS}) - ({pair} & {_PLACE}))"
    beside = lambda other: f"coalesce(abs({moved('pair')} - {moved(other)}) <= {RUN}, false)"
    return F.expr(f"""if(size({left}) + size({right}) = 0, 1D, element_at(transform(array({_shared(left, right)}), pairs ->
        size(filter(pairs, (pair, i) -> size(pairs) = 1 or {beside('get(pairs, i - 1)')} or {beside('get(pairs, i + 1)')}))
        / cast(size({left}) + size({right}) - size(pairs) as double)), 1))""")


def matching_places(left: str, right: str) -> Column:
    """(left, right) unit numbers of the anchors that two texts share."""
    return F.expr(f"""transform({_shared(left, right)},
        pair -> struct(shiftright(pair, {PLACE_BITS}) as left, pair & {_PLACE} as right))""")
