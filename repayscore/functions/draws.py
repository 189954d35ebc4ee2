"""Seeded pseudo-random draws that do not depend on partitioning.

``F.rand(seed)`` changes with the number and order of partitions. These draws
hash the seed, the row's key and a tag naming the draw instead, so the same
seed gives the same value for the same row on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 1 << 31


def _unit_hash(seed: int, tag: str, keys: Sequence[Column]) -> Column:
    """A non-negative 31-bit integer, uniform over rows."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *keys), F.lit(_SPAN))


def uniform_int(seed: int, tag: str, keys: Sequence[Column], lo: Column | int, hi: Column | int) -> Column:
    """Uniform integer in ``lo..hi`` inclusive."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.pmod(_unit_hash(seed, tag, keys), hi_c - lo_c + 1)).cast("int")


def bernoulli(seed: int, tag: str, keys: Sequence[Column], p: float) -> Column:
    """True with probability ``p``."""
    return _unit_hash(seed, tag, keys) < F.lit(int(p * _SPAN))


def uniform_choice(seed: int, tag: str, keys: Sequence[Column], values: Sequence[str]) -> Column:
    """One of ``values``, each equally likely."""
    idx = uniform_int(seed, tag, keys, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def hex_id(seed: int, tag: str, keys: Sequence[Column]) -> Column:
    """32 lower-case hex digits, distinct for distinct keys in practice."""
    return F.md5(F.concat_ws("\u0001", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys]))
