"""Building small clinic tables for tests.

Rows are made up for the tests. Every clinic table is written, empty when the
test gives no rows, so that jobs reading several tables find them all.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb

from pawledger.schema import CLINIC_TABLES, RAW_SCHEMAS

D = dt.date
TS = dt.datetime
DEC = decimal.Decimal


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write the given rows (tuples in schema order) as ``<name>.parquet`` files; return the folder."""
    folder = folder or tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for name in CLINIC_TABLES:
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def owner(owner_id, name="Ann", surname="Lee", street="1 Elm St", city="Southfield", state="MI",
          state_full="Michigan", zip_code="48075", email="ann@example.test", phone=480000001,
          stamp=TS(2020, 1, 1)):
    return (owner_id, name, surname, street, city, state, state_full, zip_code, email, phone, stamp)


def pet(pet_id, owner_id="1", kind="Dog", age=5, name="Rex", gender="M", sign_up=D(2015, 1, 1)):
    return (pet_id, name, kind, gender, age, owner_id, sign_up)


def price(procedure_id, ptype, subcode, description, value):
    return (procedure_id, ptype, subcode, description, value)


def visit(pet_id, date, ptype="CONSULTATION", subcode="01", vet_id=1, batch_id=1,
          loaded_at=TS(2016, 1, 1, 9), note=None):
    return (pet_id, date, ptype, subcode, vet_id, batch_id, loaded_at, note)


def vet(vet_id, surname="Smith", salary=DEC("1700"), rate=DEC("20.0"), overhours=80, surgery="yes",
        first="Jo", midname=None, city="Detroit"):
    return (vet_id, (first, midname, surname), ("2 Oak St", city, "MI", "Michigan", "48201"),
            ("Dog", surgery, "no"), salary, rate, overhours)


def change(change_id, owner_id, at, op="update", email=None, phone=None, street=None, city=None):
    return (change_id, owner_id, at, op, email, phone, street, city)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every clinic table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in CLINIC_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def normalise(value):
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples of normalised values (structs flattened), for multiset comparison."""
    out = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, type(v).__name__, str(v)) for v in r))
