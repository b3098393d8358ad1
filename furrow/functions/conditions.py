"""Helpers for building, combining and labelling boolean conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def matches(text: Column, pattern: str) -> Column:
    """Check whether all of `text`, including any trailing newline, matches a Java regex."""
    return text.rlike(rf"^(?:{pattern})\z")


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label in `conditions` whose condition is true, falling back to `otherwise`."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(otherwise),
    )
