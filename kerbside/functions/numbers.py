"""Numeric expressions that stay well-defined for nulls, NaN and infinities."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import DataType, FractionalType, IntegralType


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast to the target type, returning null if the value would be rounded or overflow."""
    if source_type == target_type:
        return value
    converted = value.try_cast(target_type)
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        # The cast accepts the double 2**63 and clamps it to the maximum long, 2**63 - 1.
        return when((value % 1 == 0) & (value < 2.0**63), converted)
    return converted


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns that depends only on their values.

    ``xxhash64`` skips nulls, so (null, 1) and (1, null) would collide without a null bitmask.
    """
    quoted_cols = [f"`{name}`" for name in columns]
    null_mask = " ^ ".join(
        f"shiftleft(bigint({name} IS NULL), {i})" for i, name in enumerate(quoted_cols)
    )
    return expr(f"xxhash64({int(seed)}, {null_mask}, {', '.join(quoted_cols)})")
