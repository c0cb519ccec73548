"""Fingerprints that follow edit distance: order MinHash.

Plain MinHash forgets where a k-mer stood and how often it came. Here k-mers
are numbered by occurrence, each sketch selects its few smallest, and their
hashes are put back into text order before they become one value. Two texts
agree on a sketch only if they have the same k-mers in the same order there.
One hash per k-mer serves all sketches: its first bits say which sketch it may
enter. All steps are built-in DataFrame functions on packed 64-bit numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 24  # of a k-mer in its text, in the low bits of a packed number
_SKETCH_BITS = 6     # which sketch a k-mer may enter, in the high bits
_VALUE_BITS = 20     # of each sketch's value in the fingerprint


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))


def _pack(hashed: Column, position: Column) -> Column:
    """The hash with its low bits replaced by the position."""
    return hashed.bitwiseAND(F.lit(-(1 << _POSITION_BITS))).bitwiseOR(position.cast("long"))


def _key(packed: Column) -> Column:
    return F.shiftright(packed, _POSITION_BITS)


def _sketch(packed: Column) -> Column:
    return F.shiftright(packed, 64 - _SKETCH_BITS)


def _value(chosen: Column, length: int) -> Column:
    """The fingerprint's number for the sketch that starts at each of its first entries."""
    def entry(x: Column, i: Column) -> Column:
        own = F.filter(F.slice(chosen, i + 1, length), lambda y: _sketch(y) == _sketch(x))
        in_order = F.array_sort(F.transform(own, lambda y: F.struct(_position(y).alias("at"), _key(y).alias("key"))))
        value = F.xxhash64(F.transform(in_order, lambda y: y["key"])).bitwiseAND(F.lit((1 << _VALUE_BITS) - 1))
        first = (i == 0) | (_sketch(F.get(chosen, i - 1)) != _sketch(x))
        return F.when(first, F.shiftleft(_sketch(x) + (1 << _SKETCH_BITS - 1), _VALUE_BITS).bitwiseOR(value))
    return F.array_compact(F.transform(chosen, entry))


def with_fingerprint(texts: DataFrame, text: Column, name: str, words: int = 2, length: int = 2) -> DataFrame:
    """``texts`` with a column ``name``: the order MinHash of ``text`` as array<bigint>.

    K-mers are runs of ``words`` words; a shorter text is one k-mer. Each of 64
    sketches takes the ``length`` smallest of its k-mers. Equal texts have
    equal fingerprints. A null text counts as empty, and a text without words
    has an empty fingerprint. Positions count up to 16 million words a text.
    """
    found, sorted_keys, keys, numbered, chosen = (f"{name}_{x}" for x in ("words", "sorted", "keys", "numbered", "chosen"))
    split = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    texts = texts.withColumn(found, split)
    count = F.when(F.size(found) > 0, F.greatest(F.size(found) - (words - 1), F.lit(1))).otherwise(0)
    hashed = F.transform(F.slice(found, 1, count), lambda _, i: _pack(F.xxhash64(F.slice(found, i + 1, words)), i))
    texts = texts.withColumn(sorted_keys, F.sort_array(hashed)).drop(found)
    texts = texts.withColumn(keys, F.transform(sorted_keys, _key))

    def number(x: Column, i: Column) -> Column:
        def same(back: Column) -> Column:
            return F.get(keys, i - back) == _key(x)
        # Equal keys stand together, so how many come before is found by halving steps.
        steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(_POSITION_BITS))])
        many = F.aggregate(steps, F.lit(0), lambda back, step: F.when(same(back + step), back + step).otherwise(back))
        earlier = F.when(same(F.lit(2)), many).when(same(F.lit(1)), 1).otherwise(0).cast("long")
        return _pack(F.xxhash64(_key(x), earlier), _position(x))

    texts = texts.withColumn(numbered, F.sort_array(F.transform(sorted_keys, number))).drop(sorted_keys, keys)
    smallest = F.filter(numbered, lambda x, i: (i < length) | (_sketch(F.get(numbered, i - length)) != _sketch(x)))
    texts = texts.withColumn(chosen, smallest).drop(numbered)
    return texts.withColumn(name, _value(F.col(chosen), length)).drop(chosen)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as a string: seven hex digits for each sketch in use."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 7, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of sketches, of those in use in either fingerprint, that agree; 1 if both are empty."""
    def used(fingerprint: Column) -> Column:
        return F.transform(fingerprint, lambda x: F.shiftright(x, _VALUE_BITS))
    return F.when(F.size(one) + F.size(other) == 0, 1.0).otherwise(
        F.size(F.array_intersect(one, other)) / F.size(F.array_union(used(one), used(other))))
