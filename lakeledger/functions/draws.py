"""Repeatable random draws as column expressions.

``rand(seed)`` depends on how rows are partitioned; a hash of a seed, a
purpose label and the row's own key does not. Every draw here is a 64-bit
xxHash of (seed, label, key...), so the same parameters give the same rows
at any partition count, and different labels give independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT = float(2**53)


def draw(seed: int, label: str, *keys: Column | str, n: int | Column) -> Column:
    """A uniform integer in ``[0, n)`` for the row identified by ``keys``."""
    h = F.xxhash64(F.lit(seed), F.lit(label), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, n if isinstance(n, Column) else F.lit(n))


def uniform(seed: int, label: str, *keys: Column | str) -> Column:
    """A uniform double in ``[0, 1)`` for the row identified by ``keys``."""
    return draw(seed, label, *keys, n=2**53).cast("double") / _UNIT


def pick(values: list[str], seed: int, label: str, *keys: Column | str) -> Column:
    """One of ``values``, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (draw(seed, label, *keys, n=len(values)) + 1).cast("int"))


def uuid4(seed: int, label: str, *keys: Column | str) -> Column:
    """A version-4 UUID (lower-case hex, 8-4-4-4-12) derived from the draw keys."""
    parts = [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(label), *parts)
    h = F.sha2(key, 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def coprime_multiplier(modulus: int, seed: int) -> int:
    """A multiplier ``a`` with gcd(a, modulus) = 1, so ``(a*i + b) mod modulus`` is a permutation."""
    from math import gcd

    a = 99_999_989 + 2 * (seed % 1000)
    while gcd(a, modulus) != 1:
        a += 2
    return a


def permute(index: Column, modulus: int, seed: int) -> Column:
    """An affine permutation of ``[0, modulus)``: distinct indexes give distinct results."""
    a = coprime_multiplier(modulus, seed)
    b = (seed * 7_919) % modulus
    if (modulus - 1) * a + modulus >= 2**63:
        raise ValueError(f"modulus {modulus} too large for a 64-bit affine permutation")
    return F.pmod(index * F.lit(a) + F.lit(b), F.lit(modulus))
