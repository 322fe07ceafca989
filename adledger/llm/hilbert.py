"""Compute the Hilbert curve index of a grid cell with Spark bitwise operations.

Based on Skilling, "Programming the Hilbert curve" (2004).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, getbit, lit, shiftleft, shiftright, when


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Replace the ``axes`` columns, each from 0 to ``2**bits - 1``, with their Hilbert index.

    Each step is a separate projection, since a single nested expression would grow exponentially.
    """
    if not 0 < bits * len(axes) < 64:
        raise ValueError("the index needs between 1 and 63 bits")
    df = df.withColumns({axis: col(axis).cast("long") for axis in axes})
    first_axis = col(axes[0])
    for bit in range(bits - 1, 0, -1):
        low_mask = 2**bit - 1
        for axis in axes:
            # If the bit is set, invert the first axis's low bits; else swap them with this axis's.
            value = col(axis)
            is_set = getbit(value, lit(bit)) == 1
            swap_mask = first_axis.bitwiseXOR(value).bitwiseAND(low_mask)
            updates = {axis: value.bitwiseXOR(when(is_set, 0).otherwise(swap_mask))}
            updates[axes[0]] = first_axis.bitwiseXOR(
                when(is_set, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(updates)

    digits = [getbit(axis, lit(bit)) for bit in range(bits) for axis in reversed(axes)]
    shifted = (shiftleft(digit.cast("long"), pos) for pos, digit in enumerate(digits))
    df = df.withColumn(
        output_col, reduce(lambda acc, digit: acc.bitwiseOR(digit), shifted)
    )
    # The interleaved bits are the Gray code of the index; decode them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            output_col, col(output_col).bitwiseXOR(shiftright(output_col, shift))
        )
    return df.drop(*axes)
