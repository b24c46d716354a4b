"""Intermediate results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


#: Rows of one or two numbers each that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so a lost executor costs no earlier step."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(ids: DataFrame) -> DataFrame:
    """``ids``, computed once, and marked for broadcast if it is small enough; otherwise joins shuffle it."""
    ids = settled(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
