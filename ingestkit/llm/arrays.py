"""Column expressions over arrays whose time grows with the array's length, not its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each of the ``values`` joined with all before it, as in a running sum.

    Every pass joins twice as many values as the last, so a million take 20 passes. Adding
    to an array element by element would copy the array each time.
    """
    def passes(v: Column) -> Column:
        steps = F.filter(F.array(*(F.lit(1 << i) for i in range(31))), lambda step: step < F.size(v))
        return F.aggregate(steps, v, lambda done, step: F.transform(done, lambda x, i: F.when(
            i >= step, join(F.get(done, i - step), x)).otherwise(x)))

    return let(values, passes)
