"""Loads, exports and cascades that store their tables and return the stored rows.

Every job writes one new version of a ``TableStore``: the accepted or remaining
rows, with whatever was kept out and why beside them. ``folder`` names the store;
without it the job takes a fresh one under the cluster's shared folder. Running a
job again on the same folder replaces the tables it wrote, except that visit
batches, registration files and contact changes already stored count once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.operators.joins import match_keys
from pawledger.plans import io_jobs, loads, maintenance, overview, reports
from pawledger.session import new_work_dir
from pawledger.sources.store import TableStore
from pawledger.sources.tables import ClinicTables


def open_store(spark: SparkSession, folder: str | None) -> TableStore:
    """The store in ``folder``, or a new one under the shared folder."""
    return TableStore(spark, folder or new_work_dir(spark, "store"))


def store_load(spark: SparkSession, folder: str | None, result: loads.LoadResult) -> DataFrame:
    """Store what a load accepted and what it kept out; return the accepted rows as stored."""
    store = open_store(spark, folder)
    result.commit(store)
    return store.read(result.table)


def load_owners(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the typed ``owners`` table with its quarantine."""
    return store_load(spark, folder, loads.owners_load(ClinicTables(spark, data_dir).clinic_owners))


def load_patients(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the ``pets`` table with its quarantine."""
    t = ClinicTables(spark, data_dir)
    return store_load(spark, folder, loads.patients_load(t.patients, t.clinic_owners))


def load_price_list(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the ``procedure`` table with its quarantine."""
    return store_load(spark, folder, loads.price_list_load(ClinicTables(spark, data_dir).price_list))


def load_vet_staff(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the ``vets`` table with its quarantine."""
    return store_load(spark, folder, loads.vet_staff_load(ClinicTables(spark, data_dir).vet_staff))


def load_visit_batches(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the accepted batches that ``history`` does not hold yet, and list the rejected ones."""
    t = ClinicTables(spark, data_dir)
    store = open_store(spark, folder)
    loads.append_batches(store, loads.visit_batches_load(t.visit_log, t.patients, t.vet_staff))
    return store.read("history")


def load_intake_files(spark: SparkSession, data_dir: str, as_of: date | None = None,
                      folder: str | None = None) -> DataFrame:
    """Append newly registered pets to the stored ``pets``; return every registration loaded so far.

    A file that was loaded before is not loaded again. The bad lines and the rejected files of the last load are stored too.
    """
    t = ClinicTables(spark, data_dir)
    store = open_store(spark, folder)
    if "pets" not in store.tables():
        store.commit({"pets": t.patients})
    lines = t.intake_lines
    if "pets_intake" in store.tables():
        lines = lines.join(store.read("pets_intake").select("file_name").distinct(), "file_name", "left_anti")
    loads.load_intake_into(store, lines, as_of)
    return store.read("pets_intake")


def apply_contact_updates(spark: SparkSession, data_dir: str, as_of: date | None = None,
                          folder: str | None = None) -> DataFrame:
    """Store the owners after the contact change feed, and the changes without effect.

    Changes count once: running the job again on the same folder applies only
    messages that have come in since.
    """
    t = ClinicTables(spark, data_dir)
    store = open_store(spark, folder)
    owners, changes = loads.owners_load(t.clinic_owners).accepted, t.contact_updates
    if "owners_seen_changes" in store.tables():
        owners = store.read("owners")
        changes = changes.join(store.read("owners_seen_changes"), "change_id", "left_anti")
        if changes.isEmpty():
            return owners
    store.commit({"owners": maintenance.contact_updates_apply(owners, changes, as_of)},
                 appends={"owners_ignored_changes": maintenance.ignored_changes(owners, changes),
                          "owners_seen_changes": changes.select("change_id").distinct()})
    return store.read("owners")


def cascade_delete_owners(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store what remains of owners, pets and history when the owners named by delete messages go."""
    t = ClinicTables(spark, data_dir)
    (owners, pets, visits), summary = maintenance.cascade_delete(
        t.clinic_owners, t.patients, t.visit_log, maintenance.deleted_owner_codes(t.contact_updates))
    open_store(spark, folder).commit({"owners": owners, "pets": pets, "history": visits})
    return summary


def cascade_update_owner_codes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store owners and pets with normalised owner codes; a clash of codes changes nothing and raises."""
    t = ClinicTables(spark, data_dir)
    store = open_store(spark, folder)
    store.commit({"owners": t.clinic_owners, "pets": t.patients})
    maintenance.cascade_update_into(store)
    return store.read("pets").select("pet_id", "owner_id")


def export_staff_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the staff export to the new folder ``path`` and return its lines."""
    io_jobs.export_staff_csv_to(spark, data_dir, path or new_work_dir(spark, "export"))
    return io_jobs.export_staff_csv(spark, data_dir)


def owner_insert_notices(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the reminders raised for every owner row in ``owner_notices``."""
    store = open_store(spark, folder)
    store.commit({"owner_notices": maintenance.owner_insert_notices(spark, data_dir)})
    return store.read("owner_notices")


def vaccination_recall(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the rabies recall table, which does not follow later visits by itself."""
    store = open_store(spark, folder)
    store.commit({"recall": reports.vaccination_recall(spark, data_dir)})
    return store.read("recall")


def stored_overview(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The pets overview as a view over stored tables, read after the last day's visits were appended.

    The view is defined before that day is loaded and shows it without being defined again.
    """
    t = ClinicTables(spark, data_dir)
    store = open_store(spark, folder)
    last_day = F.to_date("loaded_at") == F.lit(t.visit_log.agg(F.to_date(F.max("loaded_at"))).first()[0]).cast("date")
    late = F.coalesce(last_day, F.lit(False))
    tables = {name: t.table(name) for name in overview.OVERVIEW_TABLES}
    store.commit({**tables, "visit_log": t.visit_log.filter(~late)})
    names = {name: f"{{{name}}}" for name in overview.OVERVIEW_TABLES}
    store.create_view("stored_overview", overview.overview_query(names, match_keys("subcode")))
    store.commit(appends={"visit_log": t.visit_log.filter(late)})
    return spark.table("stored_overview")
