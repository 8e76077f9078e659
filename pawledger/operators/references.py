"""Updates and deletes that keep the references between stored tables.

Both follow the declared references instead of naming tables, so a new table
takes part as soon as its references are declared. Every change is one new
version of the store: it takes effect in all tables at once or not at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.operators.checks import union_all
from pawledger.operators.joins import KEY_BROADCAST_LIMIT, checked_broadcast
from pawledger.operators.maintain import row_rules, update_rows
from pawledger.schema import STORED_REFERENCES, STORED_RULES, Reference, TableRules
from pawledger.session import checkpointed
from pawledger.sources.store import TableStore


@dataclass(frozen=True)
class UpdateOutcome:
    """Rows that an update selected, the kind of rule it broke (None if stored) and referring rows rewritten."""

    matched_rows: int
    broken_rule: str | None = None
    carried_rows: int = 0

    @property
    def changed_rows(self) -> int:
        return 0 if self.broken_rule else self.matched_rows


def rules_of_columns(rules: TableRules, columns: set[str]) -> TableRules:
    """The row rules that an assignment to ``columns`` can break."""
    def touched(by_column):
        return {c: limit for c, limit in by_column.items() if c.split(".")[0] in columns}

    return TableRules(required=tuple(c for c in rules.required if c in columns and c not in rules.key),
                      widths=touched(rules.widths), decimals=touched(rules.decimals), ranges=touched(rules.ranges))


def broken_row_rule(selected: DataFrame, rules: TableRules) -> tuple[int, str | None]:
    """The number of selected rows, and the first kind of rule (NULL, width, range) that one of them breaks."""
    kinds: dict[str, list[Column]] = {}
    for name, violated in row_rules(rules):
        kinds.setdefault(name.split(":")[0], []).append(F.coalesce(violated, F.lit(False)))
    found = selected.agg(F.count(F.lit(1)).alias("rows"),
                         *[F.coalesce(F.bool_or(F.greatest(*v, F.lit(False))), F.lit(False)).alias(kind)
                           for kind, v in kinds.items()]).first()
    return found["rows"], next((kind for kind in kinds if found[kind]), None)


def keys_break_rule(rows: DataFrame, key: str, moves: DataFrame) -> bool:
    """True if a changed key is NULL, taken twice, or still held by a row whose key did not change."""
    repeated = moves.groupBy("_new_key").count().filter("count > 1 OR _new_key IS NULL").select("_new_key")
    held = rows.filter(F.col("_old_key").eqNullSafe(F.col(key))).select(F.col(key).alias("_new_key"))
    return not repeated.unionByName(held.join(moves, "_new_key", "left_semi")).isEmpty()


def guarded_update(store: TableStore, table: str, assignments: Mapping[str, Column], where: Column | None = None,
                   stamps: Mapping[str, Column] | None = None, rules: Mapping[str, TableRules] = STORED_RULES,
                   references: Sequence[Reference] = STORED_REFERENCES) -> UpdateOutcome:
    """Update a stored table whole or, if a row would break a rule, not at all.

    Only what the update touches is checked: the selected rows against the rules
    of the assigned columns, the keys they take against those that other rows
    hold, and the parents they newly refer to. Changed keys are carried into the
    rows that refer to them, in the same version. ``stamps`` are further values
    for every updated row, such as the date of the change.
    """
    key = (rules[table].key or (None,))[0]
    before = store.read(table)
    old_key = F.col(key) if key else F.lit(None)
    rows = update_rows(before.withColumn("_old_key", old_key), {**assignments, **(stamps or {})}, where, "_touched")
    matched, broken = broken_row_rule(rows.filter("_touched"), rules_of_columns(rules[table], set(assignments)))
    if broken:
        return UpdateOutcome(matched, broken)

    changed, carried, stored = {table: rows.select(*before.columns)}, 0, store.tables()
    if key in assignments:
        moves = checkpointed(rows.filter(F.col("_touched") & ~F.col("_old_key").eqNullSafe(F.col(key)))
                             .select("_old_key", F.col(key).alias("_new_key")))
        if keys_break_rule(rows, key, moves):
            return UpdateOutcome(matched, "key")
        moves = checked_broadcast(moves)
    for reference in references:
        if reference.child == table and reference.column in assignments:
            parents = store.read(reference.parent).select(F.col(reference.key).alias("_parent"))
            taken = (rows.filter(F.col("_touched") & F.col(reference.column).isNotNull())
                     .select(F.col(reference.column).alias("_parent")).distinct())
            if not taken.join(parents, "_parent", "left_anti").isEmpty():
                return UpdateOutcome(matched, "reference")
        if reference.parent == table and reference.key in assignments and reference.child in stored:
            child = changed.get(reference.child, store.read(reference.child))
            moved = child.join(moves, F.col(reference.column) == F.col("_old_key"), "left")
            carried += moved.filter("_old_key IS NOT NULL").count()
            changed[reference.child] = moved.withColumn(
                reference.column, F.coalesce("_new_key", reference.column)).select(*child.columns)
    if matched:
        store.commit(changed)
    return UpdateOutcome(matched, None, carried)


def cascade_delete(store: TableStore, conditions: Mapping[str, Column], tables: Sequence[str],
                   references: Sequence[Reference] = STORED_REFERENCES) -> DataFrame:
    """Delete the rows that meet ``conditions`` and everything that refers to them; count both per table.

    ``tables`` lists the tables taking part, parents before their children. One
    walk along the references marks every row, so a row reached in several ways
    goes, and counts, once. Returns table_name, deleted_rows and remaining_rows.
    """
    gone: dict[tuple[str, str], DataFrame] = {}
    remaining, counts = {}, []
    for table in tables:
        rows = store.read(table)
        marked = rows.withColumn("_gone", F.coalesce(conditions.get(table, F.lit(False)), F.lit(False)))
        for reference in references:
            if reference.child == table and (reference.parent, reference.key) in gone:
                keys = gone[reference.parent, reference.key]
                marked = (marked.join(keys, F.col(reference.column) == F.col("_gone_key"), "left")
                          .withColumn("_gone", F.col("_gone") | F.col("_gone_key").isNotNull()).drop("_gone_key"))
        for key in {r.key for r in references if r.parent == table and r.child in tables}:
            keys = marked.filter(F.col("_gone") & F.col(key).isNotNull()).select(F.col(key).alias("_gone_key"))
            gone[table, key] = checked_broadcast(keys.distinct(), KEY_BROADCAST_LIMIT, materialize=True)
        remaining[table] = marked.filter("NOT _gone").select(*rows.columns)
        counts.append((table, rows))
    store.commit(remaining)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    return union_all([count(rows, "_before").crossJoin(count(store.read(table), "remaining_rows"))
                      .select(F.lit(table).alias("table_name"),
                              (F.col("_before") - F.col("remaining_rows")).alias("deleted_rows"), "remaining_rows")
                      for table, rows in counts])
