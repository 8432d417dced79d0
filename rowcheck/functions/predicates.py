"""Builders for common rule predicates. Each returns a boolean Column.

Bounds are exclusive (``gt``/``lt``) or inclusive (``ge``/``le``) exactly as
named; a bound may itself be a column. NULL inputs give NULL, which the rule
machinery treats as a failure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_col(c: ColumnLike) -> Column:
    """A column name or Column as a Column."""
    return F.col(c) if isinstance(c, str) else c


def _bound(b):
    return b if isinstance(b, Column) else F.lit(b)


def in_range(c: ColumnLike, *, gt=None, ge=None, lt=None, le=None) -> Column:
    """Range test with explicit open or closed ends; at least one bound."""
    x = as_col(c)
    parts = []
    if gt is not None:
        parts.append(x > _bound(gt))
    if ge is not None:
        parts.append(x >= _bound(ge))
    if lt is not None:
        parts.append(x < _bound(lt))
    if le is not None:
        parts.append(x <= _bound(le))
    if not parts:
        raise ValueError("in_range needs at least one bound")
    return reduce(lambda a, b: a & b, parts)


def not_null(c: ColumnLike) -> Column:
    """Completeness: the value is present. Empty strings pass."""
    return as_col(c).isNotNull()


def max_scale(c: ColumnLike, places: int) -> Column:
    """Precision: rounding half-up to ``places`` decimals changes nothing."""
    x = as_col(c)
    return x == F.round(x, places)


def ordered(earlier: ColumnLike, later: ColumnLike) -> Column:
    """Order: ``later`` is strictly after ``earlier``."""
    return as_col(later) > as_col(earlier)


def full_match_pattern(patterns: list[str]) -> str:
    """One anchored alternation that must match the whole value."""
    return "^(?:" + "|".join(patterns) + r")\z"


def matches_any(c: ColumnLike, patterns: list[str]) -> Column:
    """Format: the whole value matches one of the regular expressions."""
    return as_col(c).rlike(full_match_pattern(patterns))


def unique(count_col: ColumnLike) -> Column:
    """Uniqueness: the row's key occurs exactly once (a NULL count fails)."""
    return as_col(count_col) == F.lit(1)


def any_present(*cols: ColumnLike) -> Column:
    """Membership: at least one of the lookup-match columns is not NULL."""
    return reduce(lambda a, b: a | b, [as_col(c).isNotNull() for c in cols])
