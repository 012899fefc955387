"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

All documents sample the same part of the hash space, so the common share of two
fingerprints estimates how much of the smaller document lies in the larger one,
however unequal their lengths.  Very short texts would often keep nothing: a text with few hashes
below the fraction keeps its LEAST smallest ones instead.  Each fingerprint says up to which hash
it is complete, so any two can be compared, or merged into that of both documents' shingles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripscope.llm.columns import let, shingle_hashes

SHINGLE = 5
FRACTION = 1 / 16
LEAST = 16

LOWEST = -(1 << 63)
HIGHEST = (1 << 63) - 1


def _limit(fraction: float) -> int:
    return LOWEST + int(fraction * 2 ** 64)


def fingerprint(text: str | Column, fraction: float = FRACTION) -> Column:
    """``hashes``, kept in ascending order, and ``upto``: no hash of the text up to this one is
    missing.  A text without words, or null, has none."""
    below = _limit(fraction) - 1

    def smallest(hashes: Column) -> Column:
        some = F.slice(hashes, 1, LEAST)
        return F.struct(some.alias("hashes"), F.when(F.size(hashes) <= LEAST, F.lit(HIGHEST)).otherwise(
            F.greatest(F.element_at(some, -1), F.lit(below))).alias("upto"))

    def keep(hashes: Column) -> Column:
        low = F.array_distinct(F.filter(hashes, lambda h: h <= below))
        return let(low, lambda x: F.when(F.size(x) >= LEAST, F.struct(F.sort_array(x).alias("hashes"), F.lit(below).alias("upto")))
                   .otherwise(let(F.sort_array(F.array_distinct(hashes)), smallest)))

    return let(shingle_hashes(text, SHINGLE), keep)


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as one string of 16 hexadecimal digits for each hash, after those for ``upto``."""
    fingerprint = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    digits = lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))
    return F.concat(digits(fingerprint["upto"]), F.lit(":"), F.array_join(F.transform(fingerprint["hashes"], digits), ""))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of all shingles of two documents, from theirs alone."""
    def both(upto: Column) -> Column:
        return F.struct(F.sort_array(F.filter(F.array_union(a["hashes"], b["hashes"]), lambda h: h <= upto)).alias("hashes"),
                        upto.alias("upto"))

    return let(F.least(a["upto"], b["upto"]), both)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of the smaller document's shingles that the larger has
    too, 0 to 1.  Two empty fingerprints are alike (1), an empty and another are not (0)."""
    def share(upto: Column) -> Column:
        both = F.size(F.filter(F.array_intersect(a["hashes"], b["hashes"]), lambda h: h <= upto))
        least = F.least(*[F.size(F.filter(x["hashes"], lambda h: h <= upto)) for x in (a, b)])
        return F.when(least > 0, both / least).otherwise(F.lit(0.0))

    sizes = F.size(a["hashes"]), F.size(b["hashes"])
    return F.when(F.least(*sizes) == 0, (sizes[0] == sizes[1]).cast("double")).otherwise(let(F.least(a["upto"], b["upto"]), share))
