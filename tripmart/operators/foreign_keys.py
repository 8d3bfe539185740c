"""Referential integrity checks against lookup tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.rules import Rules
from tripmart.operators.sizing import broadcast_if_small

MAX_INLINED_KEYS = 20_000


@dataclass(frozen=True)
class ForeignKey:
    """A ``column`` whose values must exist in the integer ``key`` column of ``table``."""

    column: str
    table: str
    key: str


def build_foreign_key_rules(
    rows: DataFrame,
    foreign_keys: Mapping[str, ForeignKey],
    tables: Mapping[str, DataFrame],
) -> tuple[DataFrame, Rules]:
    """Return the rows to validate and one validation rule per foreign key.

    Up to ``MAX_INLINED_KEYS`` referenced keys are inlined as literals, which avoids a join and allows predicate
    pushdown. Above that limit the lookup tables are joined, adding one column per foreign key. Either way each
    input row is returned exactly once, even if a lookup table contains duplicate keys.
    """
    keys = _collect_inlinable_keys(
        {(fk.table, fk.key) for fk in foreign_keys.values()}, tables
    )
    if keys is not None:
        return rows, {
            name: _build_in_predicate(fk.column, keys[fk.table, fk.key])
            for name, fk in foreign_keys.items()
        }
    for name, fk in foreign_keys.items():
        lookup_keys = (
            broadcast_if_small(tables[fk.table])
            .selectExpr(f"{fk.key} AS listed_{name}")
            .distinct()
        )
        rows = rows.join(lookup_keys, F.expr(f"{fk.column} = listed_{name}"), "left")
    return rows, {name: f"listed_{name} IS NOT NULL" for name in foreign_keys}


def _collect_inlinable_keys(
    columns: Collection[tuple[str, str]], tables: Mapping[str, DataFrame]
) -> dict[tuple[str, str], set[int]] | None:
    """Collect the values of each (table, column) in a single job. Return None if there are too many to inline."""
    columns = sorted(columns)
    keys: dict[tuple[str, str], set[int]] = {column: set() for column in columns}
    if key_dfs := [
        tables[table].selectExpr(str(index), key)
        for index, (table, key) in enumerate(columns)
    ]:
        key_rows = (
            reduce(DataFrame.union, key_dfs).coalesce(1).take(MAX_INLINED_KEYS + 1)
        )
        if len(key_rows) > MAX_INLINED_KEYS:
            return None
        for index, key in key_rows:
            keys[columns[index]].add(key)
    return {column: values - {None} for column, values in keys.items()}


def _build_in_predicate(column: str, keys: set[int]) -> str:
    if not keys:
        return "false"
    if max(keys) - min(keys) + 1 == len(keys):
        return f"({column} >= {min(keys)} AND {column} <= {max(keys)})"
    return f"{column} IN ({', '.join(map(str, sorted(keys)))})"
