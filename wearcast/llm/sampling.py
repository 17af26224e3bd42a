"""Samples that reruns repeat, of the right size however small their share of the rows is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS = 1 << 63


def in_sample(key: Column, share: float) -> Column:
    """Whether a row is among the ``share`` of all keys that is taken; equal keys are taken together.

    All 63 bits of the key's hash count, so shares far below a millionth work.
    """
    return F.lit(True) if share >= 1 else F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 1) < F.lit(int(share * _STEPS))
