"""Loading raw clinic records into the typed clinic tables.

Every load splits its input into accepted rows and quarantined rows with the
first rule they break; a bad row never fails the load. ``LoadResult.commit``
writes the accepted rows and the quarantine to a ``TableStore`` as one new
version. The registered jobs (``load_owners(spark, data_dir)`` and so on)
return the accepted rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawledger.functions.expressions import fits_decimal, quarter, to_decimal
from pawledger.operators.checks import first_failed_rule
from pawledger.operators.joins import checked_broadcast, is_small
from pawledger.operators.ordering import SINGLE_TASK_ROW_LIMIT, assign_keys
from pawledger.schema import CLINIC_RULES, DEFAULT_VET_ID, INTAKE_FIELDS, VETS_SCHEMA
from pawledger.session import checkpointed
from pawledger.sources.store import TableStore
from pawledger.sources.tables import ClinicTables
from pawledger.sources.text import csv_fields, csv_is_well_formed, csv_value, drop_trailing_cr

RULE_COLUMN = "rule"


@dataclass
class LoadResult:
    """Accepted rows, quarantined rows (with ``rule``) and, for batch loads, rejected groups."""

    table: str
    accepted: DataFrame
    quarantined: DataFrame
    rejected: DataFrame | None = None
    high_water: dict[str, int | None] = field(default_factory=dict)
    assigned_key: str | None = None

    def marks(self) -> dict[str, int | None]:
        """The key marks after this load: the highest key it gave out, if it gave out any."""
        if self.assigned_key is None:
            return self.high_water
        last = self.accepted.agg(F.max(self.assigned_key)).first()[0]
        return self.high_water if last is None else {**self.high_water, self.table: last}

    def commit(self, store: TableStore) -> int:
        """Write accepted rows as the new table version, with the quarantine beside it."""
        tables = {self.table: self.accepted, f"{self.table}_quarantine": self.quarantined}
        if self.rejected is not None:
            tables[f"{self.table}_rejected"] = self.rejected
        return store.commit(tables, self.marks())


def _width_rules(widths: dict[str, int]) -> list[tuple[str, Column]]:
    return [(f"width:{c}", F.char_length(F.col(c)) > n) for c, n in widths.items()]


def _not_null_rules(columns) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in columns]


def _range_rules(ranges: dict[str, tuple[int, int]]) -> list[tuple[str, Column]]:
    return [(f"range:{c}", ~F.col(c).between(lo, hi)) for c, (lo, hi) in ranges.items()]


def _split(df: DataFrame, rule: Column) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn(RULE_COLUMN, rule)
    accepted = flagged.filter(F.col(RULE_COLUMN).isNull()).drop(RULE_COLUMN)
    quarantined = flagged.filter(F.col(RULE_COLUMN).isNotNull())
    return accepted, quarantined


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, flagged with ``_repeated``.

    Only key values are shuffled (partially aggregated per task), so a value
    held by a large share of the rows costs one row per task; the list,
    normally tiny, is materialised once and broadcast behind a size check.
    """
    repeated = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select(key, F.lit(True).alias("_repeated")))
    return checked_broadcast(repeated, materialize=True)


def _key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows plus ``_versions`` > 1 where different rows share the key.

    A key has two different rows exactly when the smallest and the largest of
    its whole rows differ, which one partially aggregated pass over the raw
    rows finds (a key sent many times costs one row per task). Exact repeats
    are removed separately, also with map-side partial aggregation.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    conflicts = (df.filter(F.col(key).isNotNull()).groupBy(key)
                 .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
                 .filter(~F.col("_lo").eqNullSafe(F.col("_hi")))
                 .select(key, F.lit(True).alias("_conflict")))
    return (df.dropDuplicates().join(checked_broadcast(conflicts, materialize=True), key, "left")
            .withColumn("_versions", F.when(F.col("_conflict"), F.lit(2)).otherwise(F.lit(1)))
            .drop("_conflict"))


# ---------------------------------------------------------------- owners

def owners_load(owners: DataFrame) -> LoadResult:
    rules = CLINIC_RULES["clinic_owners"]
    rows = _key_conflicts(owners, "owner_id")
    rule = first_failed_rule(_not_null_rules(rules.required) + _width_rules(rules.widths)
                             + [("key_conflict:owner_id", F.col("_versions") > 1)])
    accepted, quarantined = _split(rows, rule)
    return LoadResult("owners", accepted.drop("_versions"), quarantined.drop("_versions"))


def load_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed owners table: one row per owner code passing every rule, values as given."""
    return owners_load(ClinicTables(spark, data_dir).clinic_owners).accepted


LOAD_OWNERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM clinic_owners),
v AS (SELECT owner_id, count(*) AS n FROM d GROUP BY owner_id)
SELECT d.* FROM d JOIN v ON d.owner_id = v.owner_id
WHERE v.n = 1 AND d.name IS NOT NULL AND d.surname IS NOT NULL AND d.street_address IS NOT NULL
  AND d.city IS NOT NULL AND length(d.owner_id) <= 8 AND length(d.name) <= 16 AND length(d.surname) <= 16
  AND length(d.street_address) <= 32 AND length(d.city) <= 32 AND coalesce(length(d.state), 0) <= 8
  AND coalesce(length(d.email), 0) <= 32
"""


# ---------------------------------------------------------------- patients

def recode_gender(gender: Column) -> Column:
    """'male' becomes 'M' and 'female' becomes 'F', exactly; anything else passes."""
    return F.when(gender == "male", F.lit("M")).when(gender == "female", F.lit("F")).otherwise(gender)


def patients_load(patients: DataFrame, owners: DataFrame) -> LoadResult:
    rules = CLINIC_RULES["patients"]
    codes = owners.select(F.col("owner_id").alias("_code")).distinct().withColumn("_known", F.lit(True))
    rows = (patients.withColumn("gender", recode_gender(F.col("gender")))
            .join(codes, F.col("owner_id") == F.col("_code"), "left")
            .join(_repeated_keys(patients, "pet_id"), "pet_id", "left")
            .withColumn("_copies", F.when(F.col("_repeated"), F.lit(2)).otherwise(F.lit(1)))
            .drop("_repeated"))
    rule = first_failed_rule(
        _not_null_rules(rules.required) + _width_rules(rules.widths) + _range_rules(rules.ranges)
        + [("foreign_key:owner_id", F.col("owner_id").isNotNull() & F.col("_known").isNull()),
           ("key_conflict:pet_id", F.col("_copies") > 1)])
    accepted, quarantined = _split(rows.drop("_code"), rule)
    return LoadResult("pets", accepted.drop("_known", "_copies"), quarantined.drop("_known", "_copies"))


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pets table: gender recoded, age and owner checked, violating rows quarantined."""
    t = ClinicTables(spark, data_dir)
    return patients_load(t.patients, t.clinic_owners).accepted


LOAD_PATIENTS_SQL = """
SELECT pet_id, name, kind,
       CASE WHEN gender = 'male' THEN 'M' WHEN gender = 'female' THEN 'F' ELSE gender END AS gender,
       age, owner_id, sign_up
FROM patients p
WHERE pet_id IS NOT NULL AND name IS NOT NULL AND kind IS NOT NULL AND gender IS NOT NULL
  AND length(name) <= 50 AND length(kind) <= 8
  AND length(CASE WHEN gender = 'male' THEN 'M' WHEN gender = 'female' THEN 'F' ELSE gender END) <= 8
  AND (age IS NULL OR age BETWEEN 0 AND 19)
  AND (owner_id IS NULL OR owner_id IN (SELECT owner_id FROM clinic_owners))
"""


# ---------------------------------------------------------------- price list

def price_list_load(prices: DataFrame) -> LoadResult:
    rules = CLINIC_RULES["price_list"]
    rows = prices.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("procedure_id")))
    rule = first_failed_rule(
        _not_null_rules(rules.required) + [("key_conflict:procedure_id", F.col("_copies") > 1)]
        + _range_rules(rules.ranges) + _width_rules(rules.widths))
    accepted, quarantined = _split(rows, rule)
    return LoadResult("procedure", accepted.drop("_copies"), quarantined.drop("_copies"))


def load_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure table: price within 5..775 (NULL passes), widths enforced, subcodes kept as text."""
    return price_list_load(ClinicTables(spark, data_dir).price_list).accepted


LOAD_PRICE_LIST_SQL = """
SELECT * FROM price_list WHERE procedure_id IS NOT NULL
  AND procedure_id IN (SELECT procedure_id FROM price_list GROUP BY procedure_id HAVING count(*) = 1)
  AND (price IS NULL OR price BETWEEN 5 AND 775)
  AND coalesce(length(procedure_type), 0) <= 32 AND coalesce(length(procedure_subcode), 0) <= 8
  AND coalesce(length(description), 0) <= 32
"""


# ---------------------------------------------------------------- staff

def vet_staff_load(vets: DataFrame) -> LoadResult:
    rules = CLINIC_RULES["vet_staff"]
    rows = vets.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("vet_id")))
    decimal_rules = [(f"width:{c}", ~fits_decimal(F.col(c), p, s)) for c, (p, s) in rules.decimals.items()]
    rule = first_failed_rule(
        _not_null_rules(rules.required) + [("key_conflict:vet_id", F.col("_copies") > 1)]
        + decimal_rules + _range_rules(rules.ranges) + _width_rules(rules.widths))
    flagged = rows.withColumn(RULE_COLUMN, rule)
    accepted = flagged.filter(F.col(RULE_COLUMN).isNull()).select(
        "vet_id", "name", "address", "specialisation",
        *[F.when(F.col(c).isNotNull(), to_decimal(c, p, s)).alias(c) for c, (p, s) in rules.decimals.items()],
        "overhours")
    accepted = accepted.select(*[F.col(f.name).cast(f.dataType) for f in VETS_SCHEMA.fields])
    quarantined = flagged.filter(F.col(RULE_COLUMN).isNotNull()).drop("_copies")
    return LoadResult("vets", accepted, quarantined)


def load_vet_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vets table: pay rounded half away from zero to decimal(4,0) and decimal(3,0), structs kept."""
    return vet_staff_load(ClinicTables(spark, data_dir).vet_staff).accepted


LOAD_VET_STAFF_SQL = """
SELECT vet_id, name, address, specialisation,
       CAST(round(salary_fixed) AS DECIMAL(4,0)) AS salary_fixed,
       CAST(round(overhours_rate) AS DECIMAL(3,0)) AS overhours_rate, overhours
FROM vet_staff
WHERE vet_id IS NOT NULL
  AND vet_id IN (SELECT vet_id FROM vet_staff GROUP BY vet_id HAVING count(*) = 1)
  AND (salary_fixed IS NULL OR abs(round(salary_fixed)) < 10000)
  AND (overhours_rate IS NULL OR abs(round(overhours_rate)) < 1000)
  AND (overhours IS NULL OR overhours BETWEEN 1 AND 100)
  AND coalesce(length(name.first_name), 0) <= 16 AND coalesce(length(name.midname), 0) <= 16
  AND coalesce(length(name.surname), 0) <= 32 AND coalesce(length(address.street_address), 0) <= 32
  AND coalesce(length(address.city), 0) <= 16 AND coalesce(length(address.state), 0) <= 16
  AND coalesce(length(address.state_full), 0) <= 32 AND coalesce(length(specialisation.kind_animal), 0) <= 16
  AND coalesce(length(specialisation.surgery), 0) <= 8
  AND coalesce(length(specialisation.beauty_grooming), 0) <= 16
"""


# ---------------------------------------------------------------- visit batches

HISTORY_COLUMNS = ["pet_id", "procedure_date", "procedure_type", "procedure_subcode", "quarter", "vet_id",
                   "batch_id"]


def history_rows(visits: DataFrame) -> DataFrame:
    """Visits in the history's shape: NULL vet becomes the head vet; quarter derived."""
    return visits.select(
        "pet_id", "procedure_date", "procedure_type", "procedure_subcode",
        quarter("procedure_date").cast("int").alias("quarter"),
        F.coalesce(F.col("vet_id"), F.lit(DEFAULT_VET_ID).cast("long")).alias("vet_id"), "batch_id")


VISIT_RULES = ("foreign_key:pet_id", "foreign_key:vet_id", "range:quarter")


def batch_violations(rows: DataFrame, patients: DataFrame, vets: DataFrame) -> DataFrame:
    """Per rejected batch: the first rule (pet, vet, quarter) that any of its rows breaks.

    One pass over the rows: each meets the parent key sets in joins (the staff
    ids broadcast behind a size check, the patient ids as the planner's size
    statistics decide), gets the
    rank of the first rule it breaks, and the ranks are reduced per batch with
    a partial aggregate, so only one row per batch and task is shuffled.
    """
    pet_ids = (patients.select(F.col("pet_id").alias("_pet")).filter(F.col("_pet").isNotNull())
               .distinct().withColumn("_pet_known", F.lit(True)))
    vet_ids = checked_broadcast(vets.select(F.col("vet_id").alias("_vet")).filter(F.col("_vet").isNotNull())
                                .distinct().withColumn("_vet_known", F.lit(True)))
    flagged = (rows.select("batch_id", "pet_id", "vet_id", "quarter")
               .join(pet_ids, F.col("pet_id") == F.col("_pet"), "left")
               .join(vet_ids, F.col("vet_id") == F.col("_vet"), "left"))
    rank = (F.when(F.col("pet_id").isNotNull() & F.col("_pet_known").isNull(), F.lit(1))
            .when(F.col("_vet_known").isNull(), F.lit(2))
            .when(~F.col("quarter").between(1, 4), F.lit(3)))
    names = F.element_at(F.array(*[F.lit(r) for r in VISIT_RULES]), F.col("_first"))
    return (flagged.select("batch_id", rank.alias("_rank")).filter(F.col("_rank").isNotNull())
            .groupBy("batch_id").agg(F.min("_rank").alias("_first"))
            .select("batch_id", names.alias(RULE_COLUMN)))


def visit_batches_load(visits: DataFrame, patients: DataFrame, vets: DataFrame) -> LoadResult:
    rows = history_rows(visits)
    # Rejected batches are few; materialised once, they are broadcast (behind
    # a size check), so the accepted rows need no shuffle of the visit log.
    rejected = checked_broadcast(batch_violations(rows, patients, vets), materialize=True)
    accepted = rows.join(rejected.select("batch_id"), "batch_id", "left_anti").select(*HISTORY_COLUMNS)
    quarantined = rows.join(rejected, "batch_id", "left_semi").select(*HISTORY_COLUMNS)
    return LoadResult("history", accepted, quarantined.withColumn(RULE_COLUMN, F.lit("batch_rejected")), rejected)


def load_visit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of every batch without a violating row; repeats kept."""
    t = ClinicTables(spark, data_dir)
    return visit_batches_load(t.visit_log, t.patients, t.vet_staff).accepted


LOAD_VISIT_BATCHES_SQL = """
WITH h AS (SELECT pet_id, procedure_date, procedure_type, procedure_subcode,
                  CAST(quarter(procedure_date) AS INT) AS quarter, coalesce(vet_id, 1) AS vet_id, batch_id
           FROM visit_log),
bad AS (SELECT DISTINCT batch_id FROM h
        WHERE (pet_id IS NOT NULL AND pet_id NOT IN (SELECT pet_id FROM patients WHERE pet_id IS NOT NULL))
           OR vet_id NOT IN (SELECT vet_id FROM vet_staff WHERE vet_id IS NOT NULL)
           OR NOT (quarter BETWEEN 1 AND 4))
SELECT * FROM h WHERE batch_id NOT IN (SELECT batch_id FROM bad)
"""


def append_batches(store: TableStore, result: LoadResult) -> int:
    """Append accepted batches not yet in the stored history, as one new version.

    Batches already stored are skipped, so re-running a load appends nothing
    twice; a rejected batch changes nothing. Stored batch ids are kept in the
    small ``history_batches`` table, so the check does not scan the history.
    Only the new rows are written, sorted by pet within each file so that
    per-pet reads skip row groups.
    """
    new_rows = result.accepted
    if "history_batches" in store.entries():
        new_rows = new_rows.join(store.read("history_batches"), "batch_id", "left_anti")
    # Materialised once, so the rows and the batch ids written with them come
    # from the same computation even if a task is retried.
    new_rows = checkpointed(new_rows.select(*HISTORY_COLUMNS))
    appends = {"history": new_rows.sortWithinPartitions("pet_id", "procedure_date"),
               "history_batches": new_rows.select("batch_id").distinct()}
    if result.rejected is not None:
        rejected = result.rejected
        if "history_rejected" in store.entries():
            rejected = rejected.join(store.read("history_rejected"), "batch_id", "left_anti")
        appends["history_rejected"] = rejected
    return store.commit(appends=appends)


# ---------------------------------------------------------------- intake files

INTAKE_COLUMNS = ["pet_id", "pet_code", "name", "kind", "gender", "age", "owner_id", "sign_up", "file_name",
                  "line_no"]

AGE_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def parse_intake_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each registration file parsed into fields, with ``rule`` for bad lines.

    Line 1 of a file is its header and is skipped; a trailing carriage return
    is dropped. A line must be well-formed CSV with exactly six fields, and
    age must be an integer (spaces allowed) or NULL.
    """
    data = (lines.select("file_name", "line_no", "line").distinct()
            .filter(F.col("line_no") > 1)
            .withColumn("_text", drop_trailing_cr(F.col("line"))))
    fields = csv_fields(F.col("_text"))
    parsed = data.withColumn("_raw", F.when(csv_is_well_formed(F.col("_text")), fields))
    values = [csv_value(F.try_element_at(F.col("_raw"), F.lit(i + 1))).alias(name) for i, name in enumerate(INTAKE_FIELDS)]
    parsed = parsed.select("file_name", "line_no", "_raw", *values)
    age_text = F.col("age")
    rule = first_failed_rule([
        ("malformed_csv", F.col("_raw").isNull()),
        ("field_count", F.size("_raw") != len(INTAKE_FIELDS)),
        ("age_not_integer", age_text.isNotNull()
         & (~age_text.rlike(AGE_PATTERN) | F.trim(age_text).try_cast("int").isNull())),
    ])
    return (parsed.withColumn(RULE_COLUMN, rule)
            .withColumn("age", F.when(F.col(RULE_COLUMN).isNull(), F.trim(age_text).try_cast("int")))
            .drop("_raw"))


def intake_load(lines: DataFrame, patients: DataFrame, as_of: date | None = None,
                key_floor: int | None = None) -> LoadResult:
    """Accept whole files whose every line parses; number their pets above the current maximum.

    Keys start above both ``max(patients.pet_id)`` and ``key_floor`` (the
    stored high-water mark), so keys of removed pets are never reused.
    """
    parsed = parse_intake_lines(lines)
    # The decision per file is an aggregate, and its filter stays above the
    # aggregate, so the line parsing is evaluated once per line. The join with
    # the (usually few) rejected files is left to adaptive execution, which
    # broadcasts it when its measured size is small.
    first_bad = F.min(F.when(F.col(RULE_COLUMN).isNotNull(), F.struct("line_no", RULE_COLUMN)))
    bad_files = (parsed.groupBy("file_name").agg(first_bad.alias("_first"))
                 .filter(F.col("_first").isNotNull())
                 .select("file_name", F.col("_first.line_no").alias("first_bad_line"),
                         F.col(f"_first.{RULE_COLUMN}").alias(RULE_COLUMN)))
    good = parsed.join(bad_files.select("file_name"), "file_name", "left_anti")
    current_max = patients.agg(F.max("pet_id")).first()[0]
    start = max(x for x in (current_max, key_floor, 0) if x is not None)
    small = is_small(lines, SINGLE_TASK_ROW_LIMIT)
    keyed = assign_keys(good.drop(RULE_COLUMN), ["file_name", "line_no"], start, "pet_id", small=small)
    stamp = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    accepted = keyed.withColumn("sign_up", stamp).select(*INTAKE_COLUMNS)
    return LoadResult("pets_intake", accepted, parsed.filter(F.col(RULE_COLUMN).isNotNull()), bad_files,
                      {"pets_intake": start}, "pet_id")


def load_intake_files(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """New pets from registration files: bad files rejected whole, keys above the current maximum."""
    t = ClinicTables(spark, data_dir)
    return intake_load(t.intake_lines, t.patients, as_of).accepted


def load_intake_into(store: TableStore, lines: DataFrame, as_of: date | None = None) -> int:
    """Append the pets of registration files to the stored pets; return the store's version.

    ``pets_intake`` keeps the accepted lines of all loads with their keys. These
    are reserved in the store before any row uses them.
    """
    pets = store.read("pets")
    result = intake_load(lines, pets, as_of, store.high_water("pets"))
    accepted = checkpointed(result.accepted)
    store.reserve_keys("pets", accepted.count(), above=result.high_water["pets_intake"])
    new_pets = accepted.select(*[F.col(f).cast(pets.schema[f].dataType) for f in pets.columns])
    return store.commit({"pets_intake_quarantine": result.quarantined, "pets_intake_rejected": result.rejected},
                        appends={"pets": new_pets, "pets_intake": accepted})


def owner_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner rows the load keeps out, each with the first rule it breaks (exact repeats once)."""
    return owners_load(ClinicTables(spark, data_dir).clinic_owners).quarantined


def rejected_visit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches the guarded visit load rejects whole, with the first rule any row breaks."""
    t = ClinicTables(spark, data_dir)
    return visit_batches_load(t.visit_log, t.patients, t.vet_staff).rejected


REJECTED_VISIT_BATCHES_SQL = """
WITH h AS (SELECT pet_id, coalesce(vet_id, 1) AS vet_id, quarter(procedure_date) AS quarter, batch_id FROM visit_log),
f AS (SELECT batch_id, min(CASE
        WHEN pet_id IS NOT NULL AND pet_id NOT IN (SELECT pet_id FROM patients WHERE pet_id IS NOT NULL) THEN 1
        WHEN vet_id NOT IN (SELECT vet_id FROM vet_staff WHERE vet_id IS NOT NULL) THEN 2
        WHEN NOT (quarter BETWEEN 1 AND 4) THEN 3 END) AS r FROM h GROUP BY batch_id)
SELECT batch_id, ['foreign_key:pet_id', 'foreign_key:vet_id', 'range:quarter'][r] AS rule FROM f WHERE r IS NOT NULL
"""


def rejected_intake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration files rejected whole, with their first bad line and the rule it breaks."""
    t = ClinicTables(spark, data_dir)
    return intake_load(t.intake_lines, t.patients).rejected


def _owner_quarantine_sql() -> str:
    rules = CLINIC_RULES["clinic_owners"]
    cases = [f"WHEN d.{c} IS NULL THEN 'not_null:{c}'" for c in rules.required]
    cases += [f"WHEN length(d.{c}) > {n} THEN 'width:{c}'" for c, n in rules.widths.items()]
    cases.append("WHEN v.n > 1 THEN 'key_conflict:owner_id'")
    return f"""
SELECT * FROM (
  SELECT d.*, CASE {' '.join(cases)} END AS rule
  FROM (SELECT DISTINCT * FROM clinic_owners) d
  LEFT JOIN (SELECT owner_id, count(*) AS n FROM (SELECT DISTINCT * FROM clinic_owners) GROUP BY owner_id) v
    ON d.owner_id = v.owner_id)
WHERE rule IS NOT NULL
"""


OWNER_QUARANTINE_SQL = _owner_quarantine_sql()
