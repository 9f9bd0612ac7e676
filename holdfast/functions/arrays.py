"""Column expressions over fixed lists of conditions, rows or values."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    get,
    inline,
    lit,
    struct,
    when,
)


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right. The result is null if any term is null."""
    return reduce(operator.add, terms, lit(0))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = array(*[when(condition, name) for name, condition in conditions.items()])
    return array_except(names, array(lit(None).cast("string")))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Emit one row for each mapping of column names to literals or expressions."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def count_below(
    value: Column, sorted_values: Sequence, inclusive: bool = False
) -> Column:
    """Count the ascending constants < `value` (<= if `inclusive`) using binary search."""
    if len(sorted_values) == 0:
        return lit(0)
    constants = lit(list(sorted_values))
    is_below = operator.le if inclusive else operator.lt
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        candidate = get(constants, index + step - 1)
        return when(is_below(candidate, value), index + step).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)
