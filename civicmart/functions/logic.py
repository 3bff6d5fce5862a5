"""Helpers for combining and labelling Boolean column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions)


def all_positive(*col_names: str) -> Column:
    """Return true where all the given columns are greater than zero."""
    return all_of(F.col(name) > 0 for name in col_names)


def all_not_null(*col_names: str) -> Column:
    """Return true where all the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(*(F.when(cond, label) for label, cond in conditions.items()))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )
