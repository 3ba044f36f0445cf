"""Array literals for fitted values, and expressions that operate on them.

Per-feature logic is expressed as functions over these arrays, because one expression per feature would push
the generated code past the JVM's compilation size limit. Each literal is parsed from a single SQL string,
because calling ``lit`` on a list makes several JVM calls per element.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_insert,
    array_repeat,
    equal_null,
    expr,
    from_json,
    get,
    greatest,
    lit,
    transform,
    when,
)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a double array literal with no loss of precision."""
    return _array_literal((f"'{float(value)!r}'" for value in values), "double")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal. Hex encoding avoids escaping, regardless of content or parser settings."""
    return _array_literal((f"X'{value.encode().hex()}'" for value in values), "string")


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return _array_literal((f"double({column})" for column in columns), "double")


def select_elements(array: str, indices: Iterable[int]) -> Column:
    """Select the elements of an array column at the given 0-based indices."""
    return _map_items(array, _array_literal(map(str, indices), "int"), get)


def one_hot_encode(value: str, categories: Column) -> Column:
    """One-hot encode a column: 1 for each category that equals its value, otherwise 0."""
    return _map_items(value, categories, equal_null).cast("array<double>")


def one_hot_array(
    size: int, position: Column, on_value: float, off_value: float
) -> Column:
    """Build an array with ``on_value`` at the 1-based position and ``off_value`` elsewhere.

    A position of 0 or null gives ``off_value`` throughout. Unlike a lambda, this supports Spark code generation.
    """
    off_values = array_repeat(lit(off_value), size - 1)
    return array_insert(
        off_values,
        greatest(position.cast("int"), lit(1)),
        when(position > 0, on_value).otherwise(off_value),
    )


def bucket_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search the sorted ``lower_bounds`` for the index of the last bound <= value, or 0 if there is none."""
    bounds = from_json(lit(json.dumps(lower_bounds)), "array<long>")
    steps = _array_literal(
        (str(2**bit) for bit in reversed(range(len(lower_bounds).bit_length()))), "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(get(bounds, idx + step) <= value, idx + step).otherwise(
            idx
        ),
    )


def _map_items(
    column: str, items: Column, function: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``function`` to the column's value and each item.

    The optimiser may inline the column's expression. The outer transform binds the value once, so that the
    inner transform does not re-evaluate it for every item.
    """
    return get(
        transform(
            F.array(column),
            lambda value: transform(items, lambda item: function(value, item)),
        ),
        0,
    )


def _array_literal(expressions: Iterable[str], element_type: str) -> Column:
    return expr(f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)")
