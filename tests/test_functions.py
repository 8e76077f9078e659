"""Scalar expressions: the clinic database's arithmetic, text and date rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pawledger.functions import clinic
from pawledger.functions.expressions import (add_years, concat_skip_nulls, concat_strict, fits_decimal, int_div,
                                             round_half_away, round_to_int, to_decimal, uniform_date, uniform_int,
                                             uniform_unit)


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_integer_division_truncates(spark):
    assert tuple(one(spark, int_div(F.lit(7), F.lit(2)), int_div(F.lit(-7), F.lit(2)),
                     int_div(F.lit(555), F.lit(120)))) == (3, -3, 4)


def test_rounding_is_half_away_from_zero(spark):
    row = one(spark, round_to_int(F.lit(Decimal("20.5"))), round_to_int(F.lit(Decimal("-20.5"))),
              round_half_away(F.lit(Decimal("312.5"))), to_decimal(F.lit(Decimal("39.5")), 3, 0))
    assert tuple(row) == (21, -21, Decimal("313"), Decimal("40"))


def test_decimal_width_checks(spark):
    row = one(spark, fits_decimal(F.lit(Decimal("9999.4")), 4, 0), fits_decimal(F.lit(Decimal("9999.5")), 4, 0),
              fits_decimal(F.lit(None).cast("decimal(6,0)"), 4, 0))
    assert tuple(row) == (True, False, None)


def test_concat_variants_treat_null_differently(spark):
    row = one(spark, concat_skip_nulls(F.lit("a"), F.lit(None), F.lit(5)), concat_strict(F.lit("a"), F.lit(None)))
    assert tuple(row) == ("a5", None)


def test_a_year_after_leap_day(spark):
    assert one(spark, add_years(F.lit(dt.date(2016, 2, 29))))[0] == dt.date(2017, 2, 28)


def test_uniform_draws_are_repeatable_and_bounded(spark):
    df = spark.range(0, 20000).repartition(7)
    drawn = df.select("id", uniform_unit(3, "id").alias("u"), uniform_int(3, 1, 9, "id").alias("d"),
                      uniform_date("2012-01-01", "2016-01-01", 3, "id").alias("day"))
    again = spark.range(0, 20000).coalesce(1).select("id", uniform_unit(3, "id").alias("u"))
    assert {(r.id, r.u) for r in drawn.select("id", "u").collect()} == {(r.id, r.u) for r in again.collect()}
    stats = drawn.agg(F.min("u"), F.max("u"), F.min("d"), F.max("d"), F.min("day"), F.max("day"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and (stats[2], stats[3]) == (1, 9)
    assert stats[4] >= dt.date(2012, 1, 1) and stats[5] <= dt.date(2016, 1, 1)
    assert abs(stats[6] - 0.5) < 0.02


def test_clinic_functions_in_sql(spark):
    clinic.register_sql_functions(spark)
    row = spark.sql("SELECT price_category(NULL), price_category(25), price_category(101), "
                    "CAST(round(price_incl_vat(150, 123)) AS INT), full_name('Ann', 'Lee'), "
                    "contact_details('1 Elm', 'Troy', 'MI', NULL, 'a@b.test'), toint(' 12 ')").first()
    assert tuple(row) == ("inexpensive", "mid-range", "premium", 185, "Ann Lee", None, 12)
