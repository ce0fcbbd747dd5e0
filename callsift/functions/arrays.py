"""Array expressions that operate within a single row and require no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def transform_sql(items: Column, sql_lambda: str) -> Column:
    """Apply ``transform`` with the function written as an SQL lambda."""
    return F.call_function("transform", items, F.expr(sql_lambda))


def let(value: Column, body: Callable[[Column], Column] | str) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, a Python function or an SQL lambda."""
    # Aggregating an empty array passes the initial value directly to the finish function.
    if isinstance(body, str):
        return F.call_function(
            "aggregate", F.array(), value, F.expr("(v, _) -> v"), F.expr(body)
        )
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def total(numbers: Column) -> Column:
    """Sum an array of integers as a bigint, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def slice_range(items: Column, start: Column, end: Column) -> Column:
    """Return the items from index ``start`` to ``end`` (exclusive). Requires ``end > start``.

    Inside a lambda, Spark's ``slice`` copies the whole array on each call, which is quadratic.
    """
    return F.transform(F.sequence(start, end - 1), lambda i: items[i])


def group_by_key(
    items: Column, key: Callable[[Column], Column] = lambda item: item
) -> Column:
    """Sort ``items`` and group them into one array per key, in O(n log n).

    Items must not be null, and for structs the key must be the first field.
    """

    def split_groups(sorted_items: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~key(F.get(sorted_items, i)).eqNullSafe(
                key(F.get(sorted_items, i - 1))
            )

        def slice_groups(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            return F.transform(
                ends, lambda end, n: slice_range(sorted_items, boundaries[n], end)
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_items)), is_boundary),
            slice_groups,
        )

    return let(F.sort_array(items), split_groups)
