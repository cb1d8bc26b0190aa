"""Integer bounds and scores for Jaccard threshold joins.

Pruning bounds use exact integer arithmetic on a fraction ``p/q`` just below the
threshold, so floating-point rounding can never cut a qualifying pair (for example
``0.28 * 25`` is ``7.000000000000001`` in doubles). The final decision uses the double
test ``sim >= tau`` on the exact score.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Denominator of the integer fraction that stands in for tau in the pruning bounds.
TAU_DENOMINATOR = 1_000_000


def check_tau(tau: float) -> float:
    """Reject thresholds that make no sense for a similarity join."""
    tau = float(tau)
    if not math.isfinite(tau) or tau <= 0:
        raise ValueError(f"tau must be a finite number above 0, got {tau!r}")
    return tau


def tau_fraction(tau: float) -> tuple[int, int]:
    """``(p, q)`` with ``p/q`` strictly below ``tau`` and within ``2/q`` of it."""
    tau = check_tau(tau)
    q = TAU_DENOMINATOR
    return max(0, math.floor(tau * q) - 1), q


def floor_div(a: Column, b: int) -> Column:
    """Exact integer ``a div b`` for non-negative bigint ``a`` and positive ``b``.

    The remainder is removed first, so the division is of an exact multiple and its
    double result is exact (all operands stay far below 2**53).
    """
    a = a.cast("bigint")
    return ((a - F.pmod(a, F.lit(b).cast("bigint"))) / F.lit(b)).cast("bigint")


def prefix_length(n: Column, p: int, q: int) -> Column:
    """How many of a set's rarest items must be indexed: ``n - ceil(p*n/q) + 1`` in [0, n].

    Two sets reaching the threshold always share an item within both prefixes.
    """
    n = n.cast("bigint")
    length = n - floor_div(F.lit(p) * n + F.lit(q - 1), q) + F.lit(1)
    return F.greatest(F.lit(0), F.least(n, length)).cast("int")


def index_prefix_length(n: Column, p: int, q: int) -> Column:
    """Prefix to index for the smaller set of a pair: ``n - ceil(2p*n/(p+q)) + 1`` in [0, n].

    When the smaller set is indexed with this shorter prefix and the larger one probes
    with ``prefix_length``, a qualifying pair still shares an item within both, because
    the overlap it needs is at least ``2*tau/(1+tau)`` times the smaller size.
    """
    n = n.cast("bigint")
    length = n - floor_div(F.lit(2 * p) * n + F.lit(p + q - 1), p + q) + F.lit(1)
    return F.greatest(F.lit(0), F.least(n, length)).cast("int")


def required_overlap(n1: Column, n2: Column, p: int, q: int) -> Column:
    """Smallest shared-item count two sets of these sizes need: ``ceil(p*(n1+n2)/(p+q))``."""
    total = n1.cast("bigint") + n2.cast("bigint")
    return floor_div(F.lit(p) * total + F.lit(p + q - 1), p + q).cast("int")


def sizes_compatible(n1: Column, n2: Column, p: int, q: int) -> Column:
    """Length filter: the smaller set is not too small to reach the threshold."""
    big = F.greatest(n1, n2).cast("bigint")
    small = F.least(n1, n2).cast("bigint")
    return F.lit(p) * big <= F.lit(q) * small


def min_overlap(n1: Column, n2: Column, tau: float) -> Column:
    """Smallest overlap ``o`` for which the double test ``o / (n1 + n2 - o) >= tau`` holds.

    The double ratio only grows with ``o``, so comparing one intersection size with this
    bound decides the threshold exactly as the double test would, while the bound itself
    costs a few divisions. ``m`` estimates ``ceil(tau*(n1+n2)/(1+tau))`` and may be off
    by one either way; the true bound lies in ``m-2 .. m+1`` and is found by testing.
    """
    union = (n1 + n2).cast("double")
    t = F.lit(float(tau))
    m = F.ceil(t * union / (F.lit(1.0) + t)).cast("bigint")

    def passes(o: Column) -> Column:
        return (o.cast("double") / (union - o.cast("double"))) >= t

    return (
        F.when(passes(m - 2), m - 2)
        .when(passes(m - 1), m - 1)
        .when(passes(m), m)
        .otherwise(m + 1)
    )


def jaccard(overlap: Column, n1: Column, n2: Column) -> Column:
    """Intersection size over union size, as an unrounded double."""
    return overlap.cast("double") / (n1 + n2 - overlap).cast("double")


def format_pair(id1: Column, id2: Column, sim: Column) -> Column:
    """``(id1,id2):sim`` with no spaces; the score prints as the shortest round-trip decimal.

    Spark's double-to-string gives ``1.0``, ``0.75`` and ``0.6666666666666666``, and E
    notation below 0.001 (``5.0E-4``).
    """
    return F.concat(
        F.lit("("), id1.cast("string"), F.lit(","), id2.cast("string"), F.lit("):"), sim.cast("string")
    )


def token_bitmap(tokens: Column, by_value: bool = False) -> Column:
    """A 64-bit signature of a set: bit ``h(t) mod 64`` set for each token ``t``.

    With ``by_value`` integer tokens use ``t mod 64`` (exact for up to 64 distinct
    tokens); otherwise a hash of the token picks the bit.
    """
    one = F.lit(1).cast("bigint")

    def bit(t: Column) -> Column:
        slot = F.pmod(t, F.lit(64)) if by_value else F.pmod(F.xxhash64(t), F.lit(64))
        return F.call_function("shiftleft", one, slot.cast("int"))

    return F.aggregate(tokens, F.lit(0).cast("bigint"), lambda acc, t: acc.bitwiseOR(bit(t)))


def bitmap_overlap_bound(sig1: Column, sig2: Column, n1: Column, n2: Column) -> Column:
    """An upper bound on the overlap of two sets from their signatures.

    Every bit set in one signature but not the other stands for at least one token of
    that set missing from the other set.
    """
    only1 = F.bit_count(sig1.bitwiseAND(F.bitwise_not(sig2)))
    only2 = F.bit_count(sig2.bitwiseAND(F.bitwise_not(sig1)))
    return F.least(n1 - only1, n2 - only2)
