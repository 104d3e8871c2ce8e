"""Document fingerprints from closed syncmers, as column expressions.

A text is a sequence of symbols: its words, in pieces of up to four characters.
A run of K symbols is an anchor if, of all runs of S symbols inside it, the one
with the smallest hash stands at either end.  That depends on the run alone, so an
edit changes only the anchors it touches and equal passages have equal anchors
wherever they stand.

A fingerprint keeps anchors of the whole text with their positions: all of a short
text, and a fixed quarter of all hashes of a longer one, so it grows with the text.
Two texts are matched at the offset at which most of their anchors agree.  A passage
counts where it stands in order, also if one text is only a small part of the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K, S = 5, 2
FULL = 64  # texts with up to so many distinct anchors keep them all
_INNER = K - S + 1  # runs of S symbols in a run of K


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def syncmers(text: Column) -> Column:
    """The anchors of a text in order: an array of (at, hash), where `at` counts
    the symbols before the anchor.  A text of fewer than K symbols is one anchor,
    and one that is null or has no symbol has none."""
    symbols = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\S{1,4})"), F.lit(1))

    def inner_runs(a: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(a) - S),
                           lambda i: F.xxhash64(*[F.get(a, i + j) for j in range(S)]))

    def anchors(h: Column) -> Column:
        def judge(i: Column) -> Column:
            run = [F.get(h, i + j) for j in range(_INNER)]
            closed = F.least(run[0], run[-1]) <= F.least(*run[1:-1])
            # Every S-th inner run, and the last, cover all symbols.
            return F.when(closed, F.struct(i.alias("at"), F.xxhash64(*run[::S], run[-1]).alias("hash")))

        return F.filter(F.transform(F.sequence(F.lit(0), F.size(h) - _INNER), judge), lambda x: x.isNotNull())

    def of_symbols(a: Column) -> Column:
        whole = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(F.array_join(a, " ")).alias("hash")))
        return (F.when(F.size(a) >= K, _let(inner_runs(a), anchors))
                .when(F.size(a) > 0, whole).otherwise(F.array().cast("array<struct<at:int,hash:bigint>>")))

    return _let(symbols, of_symbols)


def _hash(x: Column) -> Column:
    return F.shiftright(x, 32)


def _at(x: Column) -> Column:
    return x.bitwiseAND(F.lit((1 << 32) - 1))


def _in_quarter(x: Column) -> Column:
    """Whether an anchor is kept however long its text is."""
    return x.bitwiseAND(F.lit(3 << 32)) == 0


def fingerprint(text: Column) -> Column:
    """The anchors kept of a text, in order of their hashes: 32 bits of the hash,
    then 32 bits of the position."""
    packed = F.transform(syncmers(text), lambda x: x["hash"].bitwiseAND(F.lit(-1 << 32)).bitwiseOR(x["at"].cast("long")))

    def kept(a: Column) -> Column:
        few = F.size(F.array_distinct(F.transform(a, _hash))) <= FULL
        return F.sort_array(F.when(few, a).otherwise(F.filter(a, _in_quarter)))

    return _let(packed, kept)


def spell(prints: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each anchor."""
    return F.array_join(F.transform(prints, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of the shorter text's anchors that the longer one has in
    the same order, 0 to 1.  Insertions and deletions may move them by an eighth of
    the shorter text.  Two texts without anchors are alike."""
    def length(x: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(x, _at)), F.lit(-1))

    def compare(p: Column) -> Column:
        # If one text has only the quarter, the other is compared by its quarter too.
        quarter = F.exists(p, lambda x: F.forall(x, _in_quarter))
        same = F.when(quarter, F.transform(p, lambda x: F.filter(x, _in_quarter))).otherwise(p)
        by_length = F.when(length(p[0]) <= length(p[1]), same).otherwise(F.reverse(same))
        slack = F.greatest(F.lit(16), F.floor(F.least(length(p[0]), length(p[1])) / 8))
        return F.when((F.size(p[0]) == 0) & (F.size(p[1]) == 0), 1.0).otherwise(
            _let(F.struct(by_length.alias("texts"), slack.alias("slack")),
                 lambda x: _share_in_order(x["texts"][0], x["texts"][1], x["slack"])))

    return _let(F.array(a, b), compare)


def _merge(short: Column, long: Column, offset: Column) -> Column:
    """The anchors of two texts by hash and position, the shorter text's moved by
    `offset`.  The last bit tells the longer text's."""
    def place(x: Column, at: Column, side: int) -> Column:
        return x.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(F.shiftleft(F.greatest(at, F.lit(0)), 1)).bitwiseOR(F.lit(side).cast("long"))

    return F.sort_array(F.concat(F.transform(short, lambda x: place(x, _at(x) + offset, 0)),
                                 F.transform(long, lambda x: place(x, _at(x), 1))))


def _step(x: Column, y: Column) -> Column:
    """How far the longer text's anchor stands after the shorter one's, for two
    merged anchors of equal hash, one of each text; else null."""
    side = x.bitwiseAND(F.lit(1).cast("long"))
    far = F.shiftright(_at(y), 1) - F.shiftright(_at(x), 1)
    return F.when((_hash(x) == _hash(y)) & (side != y.bitwiseAND(F.lit(1).cast("long"))), F.when(side == 0, far).otherwise(-far))


def _share_in_order(short: Column, long: Column, slack: Column) -> Column:
    def firsts(x: Column) -> Column:
        return F.filter(x, lambda v, i: (i == 0) | (_hash(v) != _hash(F.get(x, i - 1))))

    def steps(m: Column) -> Column:
        return F.sort_array(F.filter(F.transform(m, lambda x, i: _step(x, F.get(m, i + 1))), lambda d: d.isNotNull()))

    def commonest(d: Column) -> Column:
        """The middle of the largest group of similar offsets."""
        def group(i: Column) -> Column:
            return F.floor(F.get(d, i) / slack)

        def largest(starts: Column) -> Column:
            def measure(s: Column, j: Column) -> Column:
                n = F.coalesce(F.get(starts, j + 1), F.size(d)) - s
                middle = F.get(d, s + F.floor(n / 2).cast("int"))
                return F.struct(n.alias("n"), (-F.abs(middle)).alias("near"), middle.alias("offset"))

            return F.array_max(F.transform(starts, measure))["offset"]

        places = F.transform(d, lambda x, i: i)
        return _let(F.filter(places, lambda i: (i == 0) | (group(i) != group(i - 1))), largest)

    def found(m: Column) -> Column:
        def has_partner(x: Column, i: Column) -> Column:
            near = [F.coalesce(F.abs(_step(x, F.get(m, i + k))) <= slack, F.lit(False)) for k in (-1, 1)]
            return (x.bitwiseAND(F.lit(1).cast("long")) == 0) & (near[0] | near[1])

        return F.size(F.filter(m, has_partner))

    # The first of each hash in both texts give the offset; then all anchors count.
    offset = _let(_let(_merge(firsts(short), firsts(long), F.lit(0)), steps), commonest)
    matched = _let(offset, lambda o: F.when(o.isNull(), 0).otherwise(_let(_merge(short, long, o), found)))
    return F.when(F.size(short) == 0, 0.0).otherwise(matched / F.size(short))
