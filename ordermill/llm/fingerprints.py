"""Fixed-size fingerprints of texts that tell how much two texts have in common.

One-permutation MinHash: the runs of ``SHINGLE`` words are hashed once, the
leading bits of a hash choose one of ``BINS`` bins, and each bin keeps its least
hash.  An empty bin borrows from a filled one; every bin has its own random order
of lenders, the same for all texts, so likeness stays unbiased on short texts.
A fingerprint holds the ``BITS`` low-order bits of each bin as a hex digit.

Everything here is a column expression.  A text of fewer words is one run; null and
empty texts have the fingerprint of no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
BINS = 128
BITS = 4
DIGITS = "0123456789abcdef"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def bin_of(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - (BINS - 1).bit_length()).cast("int")


def shingle_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")
    return let(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]),
        ),
    )


def least_by_bin(ordered: Column) -> Column:
    """The first hash of each bin; bins are the leading bits, so sorted hashes have them in a row."""
    return F.filter(ordered, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(ordered, i - 1))))


def digit(filled: Column, by_bin: Column, place: Column) -> Column:
    """The low-order bits of a bin; if it is empty, of its first lender's hash mixed with the bin's place.

    Without the mixing, one run of words would fill all bins with the same digit, and one in
    sixteen pairs of very short texts would look equal.
    """
    lender = F.array_min(F.transform(filled, lambda h: F.struct(F.xxhash64(place, bin_of(h)), h.alias("hash"))))
    kept = F.coalesce(F.element_at(by_bin, place), F.xxhash64(lender["hash"], place))
    return F.substring(F.lit(DIGITS), F.pmod(kept, F.lit(1 << BITS)).cast("int") + 1, F.lit(1))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, ``BINS`` hex digits."""
    filled = let(F.sort_array(shingle_hashes(text)), least_by_bin)
    places = F.sequence(F.lit(0), F.lit(BINS - 1))
    return let(
        filled,
        lambda f: let(
            F.map_from_arrays(F.transform(f, bin_of), f),
            lambda m: F.array_join(F.transform(places, lambda p: digit(f, m, p)), ""),
        ),
    )


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity of two texts; digits that agree by chance are allowed for."""
    equal = F.aggregate(
        F.sequence(F.lit(1), F.lit(BINS)),
        F.lit(0),
        lambda n, i: n + (F.substring(one, i, F.lit(1)) == F.substring(other, i, F.lit(1))).cast("int"),
    )
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
