"""Array expressions whose work stays small for arrays of a hundred thousand elements.

An aggregation that appends to an array copies it at every step, which takes time with the
square of its size.  The functions here cut an array into about as many parts as a part has
elements, so that only short arrays are copied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used, also inside lambda functions."""
    return F.transform(F.array(value), use)[0]


def in_parts(values: Column, use: Callable[[Column, Column], Column]) -> Column:
    """An array of ``use(part, position)`` for consecutive parts of a non-empty array, ``position`` counting from 0."""
    size = F.ceil(F.sqrt(F.size(values))).cast("int")
    starts = F.sequence(F.lit(0), F.size(values) - 1, size)
    return F.transform(starts, lambda start: use(F.slice(values, start + 1, size), start))


def before_each(values: Column, merge: Callable[[Column, Column], Column], start: int) -> Column:
    """For each element of an array of longs, all elements before it merged; ``start`` changes nothing when merged."""

    def merged(part: Column) -> Column:
        nothing = F.struct(F.lit(start).cast("long").alias("total"), F.array().cast("array<long>").alias("before"))
        return F.aggregate(
            part,
            nothing,
            lambda state, x: F.struct(
                merge(state["total"], x).alias("total"),
                F.concat(state["before"], F.array(state["total"])).alias("before"),
            ),
        )

    def whole(parts: Column) -> Column:
        earlier = merged(F.transform(parts, lambda part: part["total"]))["before"]
        return F.flatten(
            F.zip_with(parts, earlier, lambda part, e: F.transform(part["before"], lambda x: merge(e, x)))
        )

    found = bound(values, lambda v: bound(in_parts(v, lambda part, _: merged(part)), whole))
    return F.when(F.size(values) > 0, found).otherwise(F.array().cast("array<long>"))
