"""Helpers for building projections, flags and code mappings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each expression to its keyword, for ``select`` or ``agg``. Strings are SQL expressions."""
    return [
        (
            expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flag(condition: str) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return expr(f"if({condition}, 1, 0)")


def first_match(
    conditions: Mapping[object, str | Column], default: object = None
) -> Column:
    """Return the key of the first true condition, or ``default`` if none is true."""
    case_expr = None
    for value, condition in conditions.items():
        predicate = expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            when(predicate, value)
            if case_expr is None
            else case_expr.when(predicate, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def decode(
    code: str, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Map a code to its value. Null and unmapped codes return ``default``."""
    column = expr(code)
    case_expr = None
    for key, value in mapping.items():
        case_expr = (
            when(column == key, value)
            if case_expr is None
            else case_expr.when(column == key, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def coalesce_label(value: str, label: str) -> Column:
    """Return the value, or a placeholder label where it is null."""
    return coalesce(expr(value), lit(label))
