"""Helpers for aliasing computed columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword: ``agg(*named_exprs(readings="count(*)"))``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so that each is evaluated once per row.

    Catalyst inlines a plain projection into every downstream filter that references it, which would split or parse
    the same line repeatedly. Filters are not pushed through generators, so a single-row generator prevents this.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
