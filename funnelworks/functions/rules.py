"""Classification by ordered rules, under SQL's three-valued logic."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exists, lit, when

from funnelworks.functions import ColumnOrName, column


def holds(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, lit(False))


def first_match(
    rules: Mapping[str, ColumnOrName], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default`` if none matches."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(column(condition), label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(column(condition), label)
    return case_expr.otherwise(default)


def is_real_choice(label: ColumnOrName, none_markers: Sequence[str]) -> Column:
    """Return true unless the label is a "none of these" option. Null labels return true."""
    return ~holds(any_of(column(label).contains(marker) for marker in none_markers))


def has_real_selection(labels: ColumnOrName, none_markers: Sequence[str]) -> Column:
    """Return whether at least one selected label is not a "none of these" option."""
    return holds(exists(labels, lambda label: is_real_choice(label, none_markers)))
