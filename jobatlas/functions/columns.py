"""Small helpers for building expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    from_json,
    lit,
    transform,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single typed literal from a nested Python value, including empty lists and maps."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it once per row.

    Predicate pushdown copies the expression into any filter on a plain alias. Filters on a
    generator's output are not pushed down.
    """
    return explode(array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return transform(array(expr), func)[0]


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions as a non-null array, in input order."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names))
