"""Column expression helpers for labels and strings."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none is."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def translate(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    (name, value), *rest = mapping.items()
    case_expr = F.when(key == name, value)
    for name, value in rest:
        case_expr = case_expr.when(key == name, value)
    return case_expr


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces. Tabs do not count as blank."""
    return F.trim(text) == ""


def render_message(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name.

    The result is null if any substituted value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat(*parts)
