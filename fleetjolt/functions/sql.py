"""Small pieces from which larger expressions are put together."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Arguments for ``selectExpr`` from column names and their expressions."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def columns(**expressions: str) -> list[Column]:
    """Arguments for ``agg`` or ``select`` from column names and their expressions."""
    return [expr(expression) for expression in alias_expressions(expressions)]


def literal(value: str | float) -> str:
    """A text or number constant."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def is_in(value: str, options: Iterable[str | float]) -> str:
    """Whether ``value`` equals one of the constants."""
    listed = ", ".join(map(literal, options))
    return f"{value} IN ({listed})" if listed else "false"


def as_flag(condition: str) -> str:
    """1 or 0, and null where the condition cannot be judged."""
    return f"CAST({condition} AS INT)"


def named_struct(**fields: str) -> str:
    """A struct with the given fields."""
    return f"struct({', '.join(alias_expressions(fields))})"


def array_of(elements: Iterable[str]) -> str:
    """An array with the given elements."""
    return f"array({', '.join(elements)})"


def inline_structs(records: Iterable[str]) -> str:
    """One output row per struct, with a column for each of its fields."""
    return f"inline({array_of(records)})"


def pushdown_barrier(expression: str) -> str:
    """The expression as a one-row generator, which keeps later filters from each getting a copy of it."""
    return f"explode(array({expression}))"
