"""Helpers for building columns from SQL expression strings.

Wide plans use SQL strings because the JVM parses an expression in one call, whereas the Column API
makes several JVM calls per operator.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, struct


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased with its keyword name."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def select_expressions(
    expressions: Mapping[str, str], names: Iterable[str]
) -> dict[str, str]:
    """Select expressions by name, in the order of ``names``."""
    return {name: expressions[name] for name in names}


def array_sql(elements: Iterable[object]) -> str:
    return f"array({', '.join(map(str, elements))})"


def inline_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a column that explodes each input row into the given rows of SQL expressions."""
    structs = (
        ", ".join(f"'{name}', {sql}" for name, sql in row.items()) for row in rows
    )
    return expr(f"inline({array_sql(f'named_struct({fields})' for fields in structs)})")


def with_optimizer_barrier(*columns: Column | str) -> Column:
    """Wrap expensive columns so that downstream filters and explodes do not recompute them."""
    return inline(array(struct(*columns)))
