"""Evaluate rows against named rules."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import count_if, expr

from meterhouse.functions.columns import concat_matching_labels


@dataclass(frozen=True)
class RuleSet:
    """A set of named SQL conditions. A row *hits* a rule when its condition is true.

    Null conditions are treated as false, so `any_hit` and its negation split a table without losing rows.
    A plain OR and its negation would both drop a row for which the result is null.
    """

    conditions: Mapping[str, str]

    def any_hit(self) -> Column:
        """Return whether a row hits at least one rule. The result is never null."""
        predicate = (
            " OR ".join(f"({condition})" for condition in self.conditions.values())
            or "false"
        )
        return expr(f"coalesce({predicate}, false)")

    def hit_names(self, separator: str = ", ") -> Column:
        """Concatenate the names of all rules that a row hits, in rule order."""
        return concat_matching_labels(self._columns(), separator)

    def hit_counts(self) -> list[Column]:
        """Return one aggregate per rule that counts its hits, aliased to the rule name."""
        return [
            count_if(condition).alias(name)
            for name, condition in self._columns().items()
        ]

    def without(self, rule_name: str) -> Self:
        return type(self)(
            {name: rule for name, rule in self.conditions.items() if name != rule_name}
        )

    def __or__(self, other: Self) -> Self:
        return type(self)({**self.conditions, **other.conditions})

    def _columns(self) -> dict[str, Column]:
        return {name: expr(rule) for name, rule in self.conditions.items()}
