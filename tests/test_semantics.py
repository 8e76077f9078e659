"""Hand-computed cases for the clinic database's semantics that Spark spells differently.

Each test builds its own small tables (made-up rows) and states the answer
worked out by hand.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from pawledger.plans import io_jobs, loads, maintenance, reports
from pawledger.sources.tables import read_table
from tests.helpers import DEC, TS, D, owner, pet, price, vet, visit, write_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_half_key_join_fans_out_and_full_key_does_not(spark):
    # A rabies shot priced 10 whose subcode is shared by entries priced 305 and 350.
    folder = write_tables(spark, {
        "price_list": [price(1, "VACCINATIONS", "03", "Rabies", 10), price(2, "SURGERY", "03", "Spay", 305),
                       price(3, "DENTAL", "03", "Scale", 350)],
        "visit_log": [visit(7, D(2016, 3, 1), "VACCINATIONS", "03")],
        "patients": [pet(7, owner_id="1")],
        "clinic_owners": [owner("1", surname="Lee")],
    })
    assert rows(reports.top_spenders(spark, folder)) == [("Lee", 3, 665)]
    assert rows(reports.top_spenders(spark, folder, price_match="full")) == [("Lee", 1, 10)]
    billing = rows(reports.owner_billing_full_key(spark, folder))
    assert billing == [("1", 1, 10, 0)]


def test_type_share_truncates_integer_division(spark):
    counts = {"A": 1450, "B": 436, "C": 266, "D": 90, "E": 30, "F": 10}
    visits = [visit(1, D(2016, 1, 1), t) for t, n in counts.items() for _ in range(n)]
    folder = write_tables(spark, {"visit_log": visits})
    got = dict(rows(reports.type_share(spark, folder)))
    assert got == {"A": 63, "B": 19, "C": 11, "D": 3, "E": 1, "F": 0}


def test_vet_productivity_truncates_visits_and_rounds_pay(spark):
    visits = [visit(1, D(2016, 1, 1), vet_id=5) for _ in range(555)]
    folder = write_tables(spark, {"visit_log": visits,
                                  "vet_staff": [vet(5, salary=DEC("1700"), rate=DEC("20.0"), overhours=80)]})
    (surname, rate, hours, n, per_hour, fixed, total), = rows(reports.vet_productivity(spark, folder))
    assert (hours, n, per_hour, fixed) == (120, 555, 4, DEC("43"))
    assert total == DEC("28")  # (1700 + 80 * 20) / 120 = 27.5 rounds up


def test_staff_pay_rounds_half_away_from_zero_on_load(spark):
    folder = write_tables(spark, {"vet_staff": [vet(1, rate=DEC("20.5")), vet(2, rate=DEC("39.5")),
                                                vet(3, salary=DEC("12000"))]})
    loaded = loads.load_vet_staff(spark, folder)
    assert loaded.schema["salary_fixed"].dataType == T.DecimalType(4, 0)
    assert sorted((r.vet_id, r.overhours_rate) for r in loaded.collect()) == [(1, DEC("21")), (2, DEC("40"))]


def test_gross_price_and_mean_round_half_away_from_zero(spark):
    prices = [price(1, "A", "01", "x", 50), price(2, "A", "02", "y", 150)]
    # 19 prices of one type summing to 5938: mean 312.526..., rounds to 313.
    prices += [price(10 + i, "B", f"0{i + 1}", "z", p) for i, p in enumerate([312] * 18 + [5938 - 312 * 18])]
    folder = write_tables(spark, {"price_list": prices})
    gross = {r.procedure_id: r.gross for r in reports.gross_price_list(spark, folder).collect()}
    assert (gross[1], gross[2]) == (62, 185)
    means = dict(rows(reports.avg_price_by_type(spark, folder)))
    assert means["B"] == 313


def test_contact_line_is_null_when_any_part_is_null(spark):
    folder = write_tables(spark, {"clinic_owners": [owner("1", phone=None), owner("2", phone=480000002)]})
    got = {r.owner_id: r.contact_details for r in reports.contact_cards(spark, folder).collect()}
    assert got["1"] is None
    assert got["2"] == "1 Elm St, Southfield, MI, 480000002, ann@example.test"


def test_empty_email_is_not_null(spark):
    folder = write_tables(spark, {"clinic_owners": [owner("1", email=""), owner("2", email=None),
                                                    owner("3", email="  ")]})
    assert sorted(r.owner_id for r in reports.missing_emails(spark, folder).collect()) == ["1", "2"]
    got = {r.owner_id: (r.email_or_prompt, r.confirmation) for r in reports.contact_fallback(spark, folder).collect()}
    assert got["1"] == ("", "480000001")
    assert got["2"] == ("Call to get email", "480000001")
    assert got["3"] == ("  ", "  ")


def test_null_sorts_first_when_descending(spark):
    folder = write_tables(spark, {"price_list": [price(1, "A", "01", "cheap", 5), price(2, "A", "02", "none", None),
                                                 price(3, "A", "03", "dear", 700)]})
    assert rows(reports.priciest_procedure(spark, folder)) == [("02", "none", None)]


def test_price_bands_differ_only_on_null(spark):
    folder = write_tables(spark, {"price_list": [price(i, "A", f"0{i}", "x", p)
                                                 for i, p in enumerate([24, 25, 100, 101, None], start=1)]})
    bands = {r.procedure_id: r.band for r in reports.price_bands(spark, folder).collect()}
    cats = {r.procedure_id: r.category for r in reports.price_category_labels(spark, folder).collect()}
    assert bands == {1: "inexpensive", 2: "mid-range", 3: "mid-range", 4: "premium", 5: None}
    assert cats == {1: "inexpensive", 2: "mid-range", 3: "mid-range", 4: "premium", 5: "inexpensive"}


def test_recall_is_one_row_per_dog_and_date_and_clamps_leap_day(spark):
    folder = write_tables(spark, {
        "price_list": [price(1, "VACCINATIONS", "03", "Rabies", 10), price(2, "SURGERY", "03", "Spay", 305)],
        "patients": [pet(1, kind="Dog"), pet(2, kind="Cat")],
        "visit_log": [visit(1, D(2016, 2, 29), "VACCINATIONS", "03"), visit(1, D(2016, 2, 29), "SURGERY", "03"),
                      visit(2, D(2016, 5, 1), "VACCINATIONS", "03")],
    })
    assert rows(reports.vaccination_recall(spark, folder)) == [(1, D(2016, 2, 29), "Dog", D(2017, 2, 28))]


def test_literal_date_bounds_are_inclusive(spark):
    folder = write_tables(spark, {"price_list": [price(1, "A", "01", "x", 100)],
                                  "visit_log": [visit(1, D(2016, 12, 30), "A"), visit(1, D(2016, 12, 31), "A")]})
    assert rows(reports.low_revenue_procedures(spark, folder)) == [("A", "x", 100, 1, 100)]


def test_subcodes_stay_text_and_sort_in_binary_order(spark):
    folder = write_tables(spark, {"price_list": [price(1, "A", "02", "b", 10), price(2, "A", "010", "c", 10),
                                                 price(3, "A", "01", "a", 10)]})
    loaded = loads.load_price_list(spark, folder).orderBy("procedure_subcode")
    assert [r.procedure_subcode for r in loaded.collect()] == ["01", "010", "02"]


def test_sums_are_long(spark):
    folder = write_tables(spark, {"price_list": [price(1, "A", "01", "x", 700)],
                                  "visit_log": [visit(1, D(2016, 1, 1), "A")],
                                  "patients": [pet(1)], "clinic_owners": [owner("1")]})
    assert reports.top_spenders(spark, folder).schema["cost"].dataType == T.LongType()
    assert reports.revenue_rollup(spark, folder).schema["total"].dataType == T.LongType()


def test_rollup_has_subtotals_but_no_grand_total(spark):
    folder = write_tables(spark, {"price_list": [price(1, "A", "01", "x", 40)],
                                  "visit_log": [visit(1, D(2016, 1, 1), "A")],
                                  "patients": [pet(1, age=4, gender="F", kind="Cat")]})
    got = sorted(rows(reports.revenue_rollup(spark, folder)), key=str)
    assert got == sorted([("F", "Cat", 4, 40), ("F", "Cat", None, 40), ("F", None, None, 40)], key=str)


def test_percent_rank_of_four_salaries_and_null_last(spark):
    folder = write_tables(spark, {"vet_staff": [vet(i, salary=DEC(s)) for i, s in
                                                enumerate(["1000", "3000", "2000", "4000"], start=1)]
                                  + [vet(9, salary=None)]})
    got = {r.vet_id: r.percent_rank for r in reports.salary_percentile(spark, folder).collect()}
    assert got == {1: 0.0, 3: 0.25, 2: 0.5, 4: 0.75, 9: 1.0}


def test_load_visit_batches_rejects_a_batch_whole(spark):
    folder = write_tables(spark, {
        "patients": [pet(1)], "vet_staff": [vet(1)],
        "visit_log": [visit(1, D(2016, 1, 1), batch_id=1), visit(1, D(2016, 1, 1), batch_id=1, vet_id=None),
                      visit(1, D(2016, 2, 1), batch_id=2), visit(108, D(2016, 2, 1), batch_id=2),
                      visit(None, D(2016, 3, 1), batch_id=3)],
    })
    result = loads.visit_batches_load(*[read_table(spark, folder, n) for n in ("visit_log", "patients", "vet_staff")])
    assert sorted((r.batch_id, r.vet_id) for r in result.accepted.collect()) == [(1, 1), (1, 1), (3, 1)]
    assert rows(result.rejected) == [(2, "foreign_key:pet_id")]


def test_owner_load_quarantines_key_conflicts_and_keeps_exact_repeats_once(spark):
    folder = write_tables(spark, {"clinic_owners": [owner("0101"), owner("0101"), owner("7", city="A"),
                                                    owner("7", city="B"), owner("123456789"), owner("8", city=None)]})
    accepted = loads.load_owners(spark, folder)
    assert [r.owner_id for r in accepted.collect()] == ["0101"]


def test_gender_recode_is_exact(spark):
    folder = write_tables(spark, {"clinic_owners": [owner("1")],
                                  "patients": [pet(1, gender="male"), pet(2, gender="female"), pet(3, gender="Male"),
                                               pet(4, gender="K"), pet(5, gender=None), pet(6, age=20),
                                               pet(7, owner_id="01"), pet(8, owner_id=None)]})
    got = {r.pet_id: r.gender for r in loads.load_patients(spark, folder).collect()}
    assert got == {1: "M", 2: "F", 3: "Male", 4: "K", 8: "M"}


def test_contact_feed_orders_by_time_then_id_and_ignores_changes_after_delete(spark):
    made = TS(2021, 1, 1)
    folder = write_tables(spark, {
        "clinic_owners": [owner("1"), owner("2"), owner("3", stamp=made)],
        "contact_updates": [
            (1, "1", TS(2022, 1, 2), "update", "late@x.test", None, None, None),
            (2, "1", TS(2022, 1, 1), "update", "early@x.test", 480000009, None, "Troy"),
            (2, "1", TS(2022, 1, 1), "update", "early@x.test", 480000009, None, "Troy"),
            (3, "1", TS(2022, 1, 2), "update", "", None, None, None),
            (4, "2", TS(2022, 1, 1), "delete", None, None, None, None),
            (5, "2", TS(2022, 1, 3), "update", "gone@x.test", None, None, None),
            (6, "9", TS(2022, 1, 1), "update", "nobody@x.test", None, None, None),
        ]})
    as_of = D(2026, 1, 2)
    got = {r.owner_id: r for r in maintenance.apply_contact_updates(spark, folder, as_of).collect()}
    assert sorted(got) == ["1", "3"]
    assert (got["1"].email, got["1"].phone, got["1"].city) == ("", 480000009, "Troy")
    assert got["1"].data_last_updated == TS(2026, 1, 2)
    assert got["3"].data_last_updated == made


def test_cascade_delete_removes_three_levels_and_keeps_null_keys(spark):
    folder = write_tables(spark, {
        "clinic_owners": [owner("1"), owner("2")],
        "patients": [pet(1, owner_id="1"), pet(2, owner_id="2"), pet(3, owner_id=None)],
        "visit_log": [visit(1, D(2016, 1, 1)), visit(1, D(2016, 1, 1)), visit(2, D(2016, 1, 1)),
                      visit(None, D(2016, 1, 1))],
        "contact_updates": [(1, "1", TS(2022, 1, 1), "delete", None, None, None, None)],
    })
    got = {r.table_name: (r.deleted_rows, r.remaining_rows)
           for r in maintenance.cascade_delete_owners(spark, folder).collect()}
    assert got == {"clinic_owners": (1, 1), "patients": (1, 2), "visit_log": (2, 2)}


def test_owner_codes_lose_leading_zeros_in_pets(spark):
    folder = write_tables(spark, {"clinic_owners": [owner("00001013"), owner("77")],
                                  "patients": [pet(1, owner_id="00001013"), pet(2, owner_id="77"),
                                               pet(3, owner_id=None), pet(4, owner_id="0555")]})
    got = dict(rows(maintenance.cascade_update_owner_codes(spark, folder)))
    assert got == {1: "1013", 2: "77", 3: None, 4: "0555"}


def test_notices_are_worded_exactly(spark):
    folder = write_tables(spark, {"clinic_owners": [owner("1"), owner("1")]})
    got = rows(maintenance.owner_insert_notices(spark, folder))
    assert sorted(got) == [("1", 1, "Check if you can find 'phone'and add data during next visit")] * 2 + [
        ("1", 2, "Check if you can find 'other information'and add data during next visit")] * 2


def test_due_dates_only_for_vaccinations(spark):
    folder = write_tables(spark, {"visit_log": [visit(1, D(2016, 2, 29), "IMMUNIZATION"), visit(1, D(2016, 3, 1)),
                                                visit(1, None, "IMMUNIZATION")]})
    got = sorted((r.procedure_type, str(r.procedure_date), r.next_due)
                 for r in maintenance.visit_due_dates(spark, folder).collect())
    assert got == [("CONSULTATION", "2016-03-01", None), ("IMMUNIZATION", "2016-02-29", D(2017, 2, 28)),
                   ("IMMUNIZATION", "None", None)]


def test_staff_export_format(spark):
    folder = write_tables(spark, {"vet_staff": [vet(1, surname='O"Neil', midname=None, first="", city="Ann Arbor",
                                                    salary=DEC("1700"), rate=DEC("20.5"), overhours=None)]})
    lines = [r.line for r in io_jobs.export_staff_csv(spark, folder).collect()]
    assert lines[0] == "vet_id,name,address,vet_specialisation,salary_fixed,overhours_rate,overhours"
    assert lines[1] == ('"1","("""",,""O""""Neil"")","(""2 Oak St"",""Ann Arbor"",MI,Michigan,48201)",'
                        '"(Dog,yes,no)","1700","20.5",')


def test_full_key_pricing_in_every_priced_report(spark):
    # One rabies visit whose subcode (and type) are shared by other entries.
    folder = write_tables(spark, {
        "price_list": [price(1, "VACCINATIONS", "03", "Rabies", 10), price(2, "SURGERY", "03", "Spay", 305),
                       price(3, "VACCINATIONS", "04", "Booster", 350)],
        "visit_log": [visit(7, D(2016, 3, 1), "VACCINATIONS", "03"), visit(7, D(2016, 3, 2), "SURGERY", "03")],
        "patients": [pet(7, owner_id="1", age=5)],
        "clinic_owners": [owner("1", surname="Lee")],
        "vet_staff": [vet(1)],
    })
    half = {r.procedure_date: r.cost for r in reports.pet_visit_costs(spark, folder, pet_id=7).collect()}
    full = {r.procedure_date: r.cost for r in reports.pet_visit_costs(spark, folder, pet_id=7,
                                                                       price_match="full").collect()}
    assert half == {D(2016, 3, 1): 315, D(2016, 3, 2): 315} and full == {D(2016, 3, 1): 10, D(2016, 3, 2): 305}
    # Both visits carry subcode 03: four joined rows by subcode alone, two by the full key.
    assert rows(reports.frequent_patients(spark, folder).select("visits")) == [(4,)]
    assert rows(reports.frequent_patients(spark, folder, price_match="full").select("visits")) == [(2,)]
    assert sorted(r.price for r in reports.pet_priciest_treatments(spark, folder, pet_id=7,
                                                                    price_match="full").collect()) == [10, 305]
    assert rows(reports.pet_most_expensive(spark, folder)) == [(7, 350)]
    assert rows(reports.pet_most_expensive(spark, folder, price_match="full")) == [(7, 305)]
    # By subcode alone the surgery visit with the rabies subcode is recalled too.
    assert sorted(r.procedure_date for r in reports.vaccination_recall(spark, folder).collect()) == [
        D(2016, 3, 1), D(2016, 3, 2)]
    recall_full = reports.vaccination_recall(spark, folder, price_match="full").collect()
    assert [(r.procedure_date, r.next_visit) for r in recall_full] == [(D(2016, 3, 1), D(2017, 3, 1))]
    high = reports.high_revenue_procedures(spark, folder, floor=0, price_match="full").collect()
    assert sorted((r.description, r.visits) for r in high) == [("Rabies", 1), ("Spay", 1)]
    from pawledger.plans import overview
    assert overview.pets_overview(spark, folder, price_match="full").count() == 1
    with pytest.raises(ValueError):
        reports.pet_visit_costs(spark, folder, pet_id=7, price_match="type")


def test_overview_groups_on_the_whole_vet_name_with_null_parts_equal(spark):
    from pawledger.plans import overview
    folder = write_tables(spark, {
        "price_list": [price(1, "A", "01", "x", 60), price(2, "B", "01", "y", 40)],
        "clinic_owners": [owner("1")],
        "patients": [pet(5, owner_id="1", age=3, name="Rex")],
        "vet_staff": [vet(1, first="Jo", midname=None, surname="Lee"), vet(2, first="Jo", midname=None, surname="Lee"),
                      vet(3, first="Al", midname="B", surname="Kim")],
        "visit_log": [visit(5, D(2016, 1, 1), "A", "01", vet_id=1), visit(5, D(2016, 1, 2), "A", "01", vet_id=2),
                      visit(5, None, "A", "01", vet_id=3), visit(5, D(2016, 1, 3), "A", "01", vet_id=None)],
    })
    got = sorted(tuple(r) for r in overview.overview_by_vet(spark, folder, pet_id=5).collect())
    # Price 40 is not above the floor; the visit without a vet matches no staff row.
    assert got == [("Rex", 0, 60, "Al", "B", "Kim"), ("Rex", 2, 120, "Jo", None, "Lee")]
    assert rows(overview.overview_owner_pet(spark, folder, owner_id="1")) == [("Rex",)]
    assert rows(overview.overview_owner_pet(spark, folder, owner_id="01")) == []
    assert rows(overview.overview_kind_cost(spark, folder)) == [(180,)]
    assert rows(overview.overview_period_count(spark, folder, "2016-01-02", "2016-01-03")) == [(1,)]
