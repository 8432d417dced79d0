"""Named row rules and ordered rule sets.

A rule is a name plus a boolean expression over one row: TRUE means the row is
good. SQL three-valued logic applies, and everywhere in this package a NULL
result counts as a failure, so ``passed()`` folds NULL to false.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule:
    """One named rule. ``predicate`` is a Column or a SQL boolean expression."""

    __slots__ = ("name", "predicate", "sql")

    def __init__(self, name: str, predicate: Column | str):
        if not name or not isinstance(name, str):
            raise ValueError("a rule needs a non-empty name")
        self.name = name
        self.sql = predicate if isinstance(predicate, str) else None
        self.predicate = F.expr(predicate) if isinstance(predicate, str) else predicate

    def passed(self) -> Column:
        """TRUE when the rule holds; FALSE when it fails or is NULL."""
        return F.coalesce(self.predicate, F.lit(False))

    def failed(self) -> Column:
        """TRUE when the rule fails or is NULL; never NULL."""
        return ~self.passed()

    def __repr__(self) -> str:
        return f"Rule({self.name!r})"


class RuleSet:
    """An ordered collection of rules with distinct names (case-insensitive).

    Rules are combined as Column objects, never as concatenated SQL text, so
    an ``OR`` inside one rule cannot leak into the conjunction of all rules.
    """

    def __init__(self, rules: Iterable[Rule | tuple[str, Column | str]]):
        items: list[Rule] = []
        seen: set[str] = set()
        for r in rules:
            rule = r if isinstance(r, Rule) else Rule(r[0], r[1])
            key = rule.name.lower()
            if key in seen:
                raise ValueError(f"duplicate rule name: {rule.name!r}")
            seen.add(key)
            items.append(rule)
        if not items:
            raise ValueError("a rule set needs at least one rule")
        self._rules = items

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    def __len__(self) -> int:
        return len(self._rules)

    def __getitem__(self, name: str) -> Rule:
        for r in self._rules:
            if r.name == name:
                return r
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [r.name for r in self._rules]

    def sorted(self) -> list[Rule]:
        """Rules in ascending name order, the order of flag columns."""
        return sorted(self._rules, key=lambda r: r.name)

    def subset(self, names: Iterable[str]) -> RuleSet:
        return RuleSet([self[n] for n in names])

    def all_passed(self) -> Column:
        """TRUE only when every rule holds; never NULL."""
        return reduce(lambda a, b: a & b, [r.passed() for r in self._rules])

    def any_failed(self) -> Column:
        return ~self.all_passed()

    def failed_names(self) -> Column:
        """Sorted array of the names of failing rules; empty when all pass."""
        return F.array_compact(
            F.array(*[F.when(r.failed(), F.lit(r.name)) for r in self.sorted()])
        )
