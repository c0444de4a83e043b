"""Scalar expressions for geometry, time and text.

These functions take and return SQL expression strings, for use in `selectExpr`, `where` and
`exprs`. They use only Spark built-ins, and each complete expression is sent to the JVM in a single
call, so plan construction adds little to micro-batch latency.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for DataFrame methods that do not parse SQL, such as `agg` and `orderBy`."""
    return [expr(expression) for expression in expressions]


def real(number: float | str) -> str:
    """Cast a number or expression to double. Spark SQL would parse a bare `0.5` as a decimal."""
    return f"double({number})" if isinstance(number, str) else f"({float(number)!r}D)"


def not_null(*columns: str) -> str:
    """Return a predicate that checks that all columns are non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in columns)})"


def prevent_filter_pushdown(expression: str) -> str:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Spark pushes filters through a plain projection by inlining the expression, but not through a
    generator. Like any generator, the result must be a top-level expression in the projection.
    """
    return f"explode(array({expression}))"
