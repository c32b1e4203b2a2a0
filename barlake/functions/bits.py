"""Bitmap helpers for sets of small integers. ``bit_or`` merges them map-side, before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` (modulo 64) set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def word_index(position: Column) -> Column:
    """Return the index of the 64-bit bitmap word that holds a position's :func:`bit_mask`."""
    return F.shiftright(position, 6)


def highest_bit(bitmap: Column) -> Column:
    """Return the position of the highest set bit of a positive long, or null if no bit is set."""
    return F.when(bitmap > 0, F.length(F.bin(bitmap)) - 1)
