"""Jobs that store their tables: what they write, and what running them again does.

All rows are made up for the tests.
"""

from __future__ import annotations

import pytest

from pawledger.plans import guarded, histories, stored
from pawledger.sources.store import TableStore
from pawledger.sources.textio import same_multiset
from tests.helpers import TS, D, change, owner, pet, price, vet, visit, write_tables

TABLES = {
    stored.load_owners: {"owners", "owners_quarantine"},
    stored.load_patients: {"pets", "pets_quarantine"},
    stored.load_price_list: {"procedure", "procedure_quarantine"},
    stored.load_vet_staff: {"vets", "vets_quarantine"},
    stored.load_visit_batches: {"history", "history_batches", "history_rejected"},
    stored.load_intake_files: {"pets", "pets_intake", "pets_intake_quarantine", "pets_intake_rejected"},
    stored.apply_contact_updates: {"owners", "owners_ignored_changes", "owners_seen_changes"},
    stored.cascade_delete_owners: {"owners", "pets", "history"},
    stored.cascade_update_owner_codes: {"owners", "pets"},
    stored.owner_insert_notices: {"owner_notices"},
    stored.vaccination_recall: {"recall"},
    guarded.guarded_contact_updates: {"owners", "owners_refused_updates"},
    guarded.guarded_patient_inserts: {"pets", "pets_refused"},
    guarded.cascade_delete_vets: {"vet_staff", "visit_log"},
    guarded.renumber_patients: {"patients", "visit_log", "visits_without_patient"},
    histories.clean_visit_history: {"clean_history"},
    histories.owner_contact_history: {"owner_contact_history"},
}


@pytest.fixture(scope="module")
def clinic(spark):
    return write_tables(spark, {
        "clinic_owners": [owner("0007"), owner("8", surname="Kowal")],
        "patients": [pet(1, owner_id="0007"), pet(2, owner_id="8"), pet(3, owner_id="8", age=44)],
        "price_list": [price(1, "VACCINATIONS", "03", "Rabies", 10)],
        "vet_staff": [vet(1), vet(2, surname="Nowak")],
        "visit_log": [visit(1, D(2016, 2, 29), "VACCINATIONS", "03"), visit(2, D(2016, 3, 1), vet_id=2),
                      visit(9, D(2016, 3, 1), batch_id=2)],
        "contact_updates": [change(1, "8", TS(2022, 1, 1), email="x" * 33, city="Troy"),
                            change(2, "8", TS(2022, 1, 2), city="Flint"),
                            change(3, "0007", TS(2022, 1, 3), op="delete")],
        "intake_lines": [("a.csv", 1, "PetID,Name,Kind,Gender,Age,OwnerID"), ("a.csv", 2, "AB-1,Rex,Dog,M,3,8")]})


@pytest.mark.parametrize("job", TABLES, ids=lambda job: job.__name__)
def test_job_stores_its_tables_and_can_run_again(spark, clinic, tmp_path, job):
    rows = sorted(map(str, job(spark, clinic, folder=str(tmp_path)).collect()))
    assert set(TableStore(spark, str(tmp_path)).tables()) == TABLES[job]
    assert sorted(map(str, job(spark, clinic, folder=str(tmp_path)).collect())) == rows


def test_refused_update_sets_nothing(spark, clinic, tmp_path):
    (row,) = guarded.guarded_contact_updates(spark, clinic, D(2026, 1, 2), str(tmp_path)).collect()
    assert (row.owner_id, row.city, row.email) == ("8", "Flint", "ann@example.test")
    (refused,) = TableStore(spark, str(tmp_path)).read("owners_refused_updates").collect()
    assert (refused.change_id, refused.rule) == (1, "width:email")


def test_one_bad_patient_refuses_the_whole_insert(spark, clinic, tmp_path):
    got = {r.owner_id: (r.rows, r.bad_rows, r.stored_rows)
           for r in guarded.guarded_patient_inserts(spark, clinic, D(2026, 1, 2), str(tmp_path)).collect()}
    assert got == {"0007": (1, 0, 1), "8": (2, 1, 0)}
    assert [(r.pet_id, r.sign_up) for r in TableStore(spark, str(tmp_path)).read("pets").collect()] == [(1, D(2026, 1, 2))]


def test_visit_csv_keeps_awkward_text_and_fails_on_a_bad_row(spark, tmp_path):
    notes = ["", None, " a ", 'say "hi", twice', "back\\slash", "two\nlines", "cr\r\nlf", "cr\ronly", "\\N", "zażółć", '"', "#", "a,b"]
    folder = write_tables(spark, {"visit_log": [
        visit(i, D(2016, 1, 1), note=n, subcode="010", loaded_at=TS(2016, 1, 1, 9, 0, 0, 123456))
        for i, n in enumerate(notes)]})
    got = guarded.load_visit_csv(spark, folder, str(tmp_path / "out"))
    assert {r.pet_id: r.note for r in got.collect()} == dict(enumerate(notes))
    assert same_multiset(got, spark.read.parquet(f"{folder}/visit_log.parquet"))


@pytest.mark.parametrize("line", ["1,2016-01-01,X,01,1,1", "1,2016-01-01,X,01,1,1,2016-01-01T09:00:00,n,more",
                                  "1,2016-01-01,X,01,one,1,2016-01-01T09:00:00,n"])
def test_bad_csv_row_stores_nothing(spark, tmp_path, line):
    from pawledger.schema import RAW_SCHEMAS
    from pawledger.sources.csv_io import load_delimited
    (tmp_path / "in.csv").write_text(f"a,b,c,d,e,f,g,h\n{line}\n")
    with pytest.raises(Exception):
        load_delimited(spark, str(tmp_path / "in.csv"), RAW_SCHEMAS["visit_log"], str(tmp_path / "out"), multiline=True)
    assert not (tmp_path / "out" / "_SUCCESS").exists()


def test_registrations_of_later_files_continue_the_keys(spark, tmp_path):
    header = "PetID,Name,Kind,Gender,Age,OwnerID"
    lines = [("a.csv", 1, header), ("a.csv", 2, "AB-1,Rex,Dog,M,3,8")]
    later = [*lines, ("b.csv", 1, header), ("b.csv", 2, "AB-2,Tom,Cat,M,4,8")]
    for loaded in (lines, later):
        data = write_tables(spark, {"patients": [pet(5)], "intake_lines": loaded})
        rows = stored.load_intake_files(spark, data, D(2026, 1, 2), str(tmp_path)).collect()
    keys = {r.pet_code: r.pet_id for r in rows}
    assert 5 < keys["AB-1"] < keys["AB-2"]
    assert sorted(r.pet_id for r in TableStore(spark, str(tmp_path)).read("pets").collect()) == [5, *sorted(keys.values())]


def test_contact_changes_stamp_an_owner_once(spark, clinic, tmp_path):
    for day in (D(2026, 1, 2), D(2026, 5, 5)):
        (row,) = stored.apply_contact_updates(spark, clinic, day, str(tmp_path)).collect()
    assert row.data_last_updated == TS(2026, 1, 2)
