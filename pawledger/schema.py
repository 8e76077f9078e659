"""Declared schemas of the clinic's raw tables and the rules of its stored tables.

Schemas are always declared, never inferred: owner codes such as ``0101`` and
subcodes such as ``010`` are text whose leading zeros matter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()

PERSON_NAME = T.StructType([
    T.StructField("first_name", S),
    T.StructField("midname", S),
    T.StructField("surname", S),
])

ADDRESS = T.StructType([
    T.StructField("street_address", S),
    T.StructField("city", S),
    T.StructField("state", S),
    T.StructField("state_full", S),
    T.StructField("zip_code", S),
])

SPECIALISATION = T.StructType([
    T.StructField("kind_animal", S),
    T.StructField("surgery", S),
    T.StructField("beauty_grooming", S),
])


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# Raw tables as the loading jobs receive them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "price_list": _struct(
        ("procedure_id", L), ("procedure_type", S), ("procedure_subcode", S), ("description", S), ("price", I)),
    "clinic_owners": _struct(
        ("owner_id", S), ("name", S), ("surname", S), ("street_address", S), ("city", S), ("state", S),
        ("state_full", S), ("zip_code", S), ("email", S), ("phone", L), ("data_last_updated", T.TimestampNTZType())),
    "patients": _struct(
        ("pet_id", L), ("name", S), ("kind", S), ("gender", S), ("age", I), ("owner_id", S),
        ("sign_up", T.DateType())),
    "vet_staff": _struct(
        ("vet_id", L), ("name", PERSON_NAME), ("address", ADDRESS), ("specialisation", SPECIALISATION),
        ("salary_fixed", T.DecimalType(6, 0)), ("overhours_rate", T.DecimalType(5, 1)), ("overhours", I)),
    "visit_log": _struct(
        ("pet_id", L), ("procedure_date", T.DateType()), ("procedure_type", S), ("procedure_subcode", S),
        ("vet_id", L), ("batch_id", L), ("loaded_at", T.TimestampNTZType()), ("note", S)),
    "contact_updates": _struct(
        ("change_id", L), ("owner_id", S), ("changed_at", T.TimestampNTZType()), ("op", S), ("email", S),
        ("phone", L), ("street_address", S), ("city", S)),
    "intake_lines": _struct(("file_name", S), ("line_no", I), ("line", S)),
}

CLINIC_TABLES = tuple(RAW_SCHEMAS)

# Schema of the stored staff table: pay narrowed to the clinic's widths.
VETS_SCHEMA = _struct(
    ("vet_id", L), ("name", PERSON_NAME), ("address", ADDRESS), ("specialisation", SPECIALISATION),
    ("salary_fixed", T.DecimalType(4, 0)), ("overhours_rate", T.DecimalType(3, 0)), ("overhours", I))

# Schema of the stored visit history.
HISTORY_SCHEMA = _struct(
    ("pet_id", L), ("procedure_date", T.DateType()), ("procedure_type", S), ("procedure_subcode", S),
    ("quarter", I), ("vet_id", L), ("batch_id", L))

# Schema of one registration line once parsed.
INTAKE_FIELDS = ("pet_code", "name", "kind", "gender", "age", "owner_id")


@dataclass(frozen=True)
class TableRules:
    """Integrity rules of one stored clinic table.

    ``widths`` maps a (possibly dotted) column to its maximum length in
    characters; ``decimals`` maps a column to the (precision, scale) it must fit
    after rounding; ``ranges`` maps a column to inclusive bounds.
    """

    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)


# The clinic schema's rules: NOT NULL columns, keys, varchar widths, numeric
# widths and CHECK ranges, per raw table name.
CLINIC_RULES: dict[str, TableRules] = {
    "clinic_owners": TableRules(
        required=("owner_id", "name", "surname", "street_address", "city"),
        key=("owner_id",),
        unique=("surname",),
        widths={"owner_id": 8, "name": 16, "surname": 16, "street_address": 32, "city": 32, "state": 8,
                "email": 32},
    ),
    "patients": TableRules(
        required=("pet_id", "name", "kind", "gender"),
        key=("pet_id",),
        widths={"name": 50, "kind": 8, "gender": 8},
        ranges={"age": (0, 19)},
    ),
    "price_list": TableRules(
        required=("procedure_id",),
        key=("procedure_id",),
        widths={"procedure_type": 32, "procedure_subcode": 8, "description": 32},
        ranges={"price": (5, 775)},
    ),
    "vet_staff": TableRules(
        required=("vet_id",),
        key=("vet_id",),
        widths={"name.first_name": 16, "name.midname": 16, "name.surname": 32,
                "address.street_address": 32, "address.city": 16, "address.state": 16,
                "address.state_full": 32, "specialisation.kind_animal": 16, "specialisation.surgery": 8,
                "specialisation.beauty_grooming": 16},
        decimals={"salary_fixed": (4, 0), "overhours_rate": (3, 0)},
        ranges={"overhours": (1, 100)},
    ),
}

# Foreign keys: (child table, child column, parent table, parent column).
CLINIC_FOREIGN_KEYS = (
    ("patients", "owner_id", "clinic_owners", "owner_id"),
    ("visit_log", "pet_id", "patients", "pet_id"),
    ("visit_log", "vet_id", "vet_staff", "vet_id"),
)



@dataclass(frozen=True)
class Reference:
    """A column of a stored table that holds keys of another stored table."""

    child: str
    column: str
    parent: str
    key: str


# Rules of the stored tables; the history's derived quarter must be a quarter.
STORED_RULES: dict[str, TableRules] = {
    "owners": CLINIC_RULES["clinic_owners"],
    "pets": CLINIC_RULES["patients"],
    "procedure": CLINIC_RULES["price_list"],
    "vets": CLINIC_RULES["vet_staff"],
    "history": TableRules(ranges={"quarter": (1, 4)}),
}

# References between the stored tables, parents before their children.
STORED_REFERENCES = (
    Reference("pets", "owner_id", "owners", "owner_id"),
    Reference("history", "pet_id", "pets", "pet_id"),
    Reference("history", "vet_id", "vets", "vet_id"),
)

# The head vet, who takes visits recorded without a vet.
DEFAULT_VET_ID = 1
