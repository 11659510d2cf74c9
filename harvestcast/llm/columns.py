"""Keeping a caller's columns out of an operation's way."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REST = "columns_set_aside"


def sets_aside_all_but(*read: str) -> Callable:
    """For operations that return the rows of a table: pass on only the columns ``read``, the others packed into one.

    They come back under their names and in their order, whatever columns the
    operation uses inside; one with the name of a column that the operation
    adds is replaced.
    """

    def around(operation: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operation)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            others = [F.col(f"`{c}`") for c in docs.columns if c not in read]
            result = operation(docs.select(*read, F.struct(*others, F.lit(0).alias(REST)).alias(REST)), *args, **options)
            added = [c for c in result.columns if c not in (*read, REST)]
            kept = [F.col(c) if c in read else F.col(f"{REST}.`{c}`") for c in docs.columns if c not in added]
            return result.select(*kept, *added)

        return run

    return around
