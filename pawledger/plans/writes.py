"""Guarded writes to the stored clinic tables, with their write-time rules.

Each insert runs the rules the clinic's database ran as row triggers, as
projections over the inserted rows only: owners are stamped and get their
reminder notices, pets get today's sign-up date, visits get the head vet
when none is given and their calendar quarter, recall rows get their due
date. Then every integrity rule is checked, and the batch is either stored
as a new version or rejected whole with ``WriteRejected``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.expressions import add_years, quarter
from pawledger.operators.maintain import WriteRejected, guarded_append, update_rows
from pawledger.operators.references import UpdateOutcome, guarded_update
from pawledger.plans.maintenance import insert_notices
from pawledger.plans.reports import recall_rows
from pawledger.schema import CLINIC_RULES, DEFAULT_VET_ID, STORED_RULES
from pawledger.sources.store import TableStore

# The owners' state when an insert does not give one.
DEFAULT_STATE = "MI"


def _day(as_of: date | None):
    return F.lit(as_of).cast("date") if as_of is not None else F.current_date()


def insert_owners(store: TableStore, batch: DataFrame, as_of: date | None = None) -> int:
    """Insert owners: state defaults to MI when absent, the change stamp is the
    write date at midnight, and two reminder notices per row go to ``owner_notices``."""
    def stamp(rows: DataFrame) -> DataFrame:
        if "state" not in rows.columns:
            rows = rows.withColumn("state", F.lit(DEFAULT_STATE))
        return rows.withColumn("data_last_updated", _day(as_of).cast("timestamp_ntz"))

    return guarded_append(store, "owners", batch, CLINIC_RULES["clinic_owners"], before_write=stamp,
                          side_tables=lambda rows: {"owner_notices": insert_notices(rows)})


def update_rows_of(store: TableStore, table: str, assignments: dict, where=None,
                   as_of: date | None = None) -> UpdateOutcome:
    """Update a stored table whole or not at all; changed keys are carried into the rows that refer to them.

    Updated owners are restamped with the write date.
    """
    stamps = {"data_last_updated": _day(as_of).cast("timestamp_ntz")} if table == "owners" else {}
    return guarded_update(store, table, assignments, where, stamps)


def update_owners(store: TableStore, assignments: dict, where=None, as_of: date | None = None) -> int:
    """Update owners in place (a new version); an update that breaks a rule changes nothing and raises."""
    done = update_rows_of(store, "owners", assignments, where, as_of)
    if done.broken_rule:
        raise WriteRejected("owners", {done.broken_rule: done.matched_rows})
    return store.current_version()


def insert_pets(store: TableStore, batch: DataFrame, as_of: date | None = None) -> int:
    """Insert pets: sign-up is the write date whatever the batch says; owners must exist."""
    return guarded_append(store, "pets", batch, CLINIC_RULES["patients"],
                          parents=[("owner_id", "owners", "owner_id")],
                          before_write=lambda rows: rows.withColumn("sign_up", _day(as_of)))


def insert_procedures(store: TableStore, batch: DataFrame) -> int:
    """Insert price entries: key present and new, price within 5..775, widths."""
    return guarded_append(store, "procedure", batch, CLINIC_RULES["price_list"])


def insert_vets(store: TableStore, batch: DataFrame) -> int:
    """Insert staff: key present and new, overhours within 1..100, pay within its widths."""
    return guarded_append(store, "vets", batch, CLINIC_RULES["vet_staff"])


def insert_visits(store: TableStore, batch: DataFrame) -> int:
    """Insert visits: the head vet when none is given, the quarter derived; pet and vet must exist."""
    def derive(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("vet_id", F.coalesce(F.col("vet_id"), F.lit(DEFAULT_VET_ID).cast("long")))
                .withColumn("quarter", quarter("procedure_date").cast("int")))

    return guarded_append(store, "history", batch, STORED_RULES["history"],
                          parents=[("pet_id", "pets", "pet_id"), ("vet_id", "vets", "vet_id")],
                          before_write=derive)


def store_recall_table(store: TableStore, visits: DataFrame, patients: DataFrame, prices: DataFrame) -> int:
    """Store the rabies recall rows as a table that does not refresh by itself."""
    return store.commit({"recall": recall_rows(visits, patients, prices)})


def insert_recall(store: TableStore, batch: DataFrame) -> int:
    """Add recall rows; the due date is derived from the visit date, whatever the batch says."""
    rows = batch.select("pet_id", "procedure_date", "kind", add_years("procedure_date").alias("next_visit"))
    return store.commit(appends={"recall": rows})


def update_recall(store: TableStore, assignments: dict, where=None) -> int:
    """Update recall rows; rows the update matched get their due date derived again."""
    changed = update_rows(store.read("recall"), assignments, where, touched="_touched")
    derived = changed.withColumn("next_visit", F.when(F.col("_touched"), add_years("procedure_date"))
                                 .otherwise(F.col("next_visit"))).drop("_touched")
    return store.commit({"recall": derived})
