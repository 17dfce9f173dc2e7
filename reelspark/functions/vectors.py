"""Vector arithmetic on factor arrays, evaluated natively on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str, size: int | None = None) -> Column:
    """Dot product of two equal-length float arrays, summed in double and
    returned as float (the precision of the stored factors).

    With the vector length `size` known, the sum is unrolled into plain
    element products, which whole-stage code generation compiles; otherwise
    a higher-order function handles any length."""
    lcol = F.col(left) if isinstance(left, str) else left
    rcol = F.col(right) if isinstance(right, str) else right
    if size:
        total = None
        for i in range(size):
            term = lcol[i].cast("double") * rcol[i].cast("double")
            total = term if total is None else total + term
        return total.cast("float")
    products = F.zip_with(lcol, rcol, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v).cast("float")
