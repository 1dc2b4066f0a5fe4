"""Helpers to avoid repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` for use as a new column that blocks predicate pushdown.

    Spark would otherwise inline an expensive expression into every downstream filter on it, including
    the null check it infers for a join key.
    """
    return explode(array(expr))
