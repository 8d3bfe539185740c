"""Validation rules, defined as mappings from a rule name to the SQL predicate that valid rows satisfy.

A predicate that evaluates to null counts as a failure.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Mapping[str, str]


def all_rules_pass(rules: Rules) -> str:
    """Combine the rules into a plain conjunction, which allows predicate pushdown."""
    return " AND ".join(f"({condition})" for condition in rules.values())


def is_broken(condition: str) -> str:
    """Return a null-safe SQL predicate that is true when the condition is false or null."""
    return f"(({condition}) IS NOT TRUE)"


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row fails, or null if all rules pass."""
    when_clauses = " ".join(
        f"WHEN {is_broken(condition)} THEN '{name}'"
        for name, condition in rules.items()
    )
    return F.expr(f"CASE {when_clauses} END")
