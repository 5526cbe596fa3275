"""Row predicates and rule labeling. A null condition is treated as false."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, isnull, lit, when


def any_null(*columns: Column | str) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, map(isnull, columns))


def none_met(conditions: Mapping[str, Column]) -> Column:
    """Return whether none of the conditions is true. Never returns null."""
    return ~reduce(operator.or_, conditions.values()).eqNullSafe(True)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if there is none."""
    return coalesce(*_label_expressions(conditions), lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions."""
    return array_compact(array(*_label_expressions(conditions)))


def _label_expressions(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, label) for label, condition in conditions.items()]
