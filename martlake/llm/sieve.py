"""Marks of any number of keys in a table of fixed size, which every task can hold.

Keys that share a slot share their marks. So a key may seem to have a mark that
is another's, but never lacks its own: use it to skip most rows early, and an
exact join for the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 23
PER_WORD = 16


def table(marked: DataFrame) -> np.ndarray:
    """The table of (slot, marks): slots from 0 to SLOTS - 1, marks of four bits. It has 4 MB."""
    bits = F.call_function("shiftleft", F.col("marks").cast("long"), (F.col("slot") % PER_WORD * 4).cast("int"))
    found = (marked.groupBy(F.floor(F.col("slot") / PER_WORD).alias("at")).agg(F.bit_or(bits).alias("bits"))).toArrow()
    marks = np.zeros(SLOTS // PER_WORD, np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks


def marks(known: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return known[slots // PER_WORD] >> slots % PER_WORD * 4 & 15
