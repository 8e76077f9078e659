"""Jobs without a SQL statement, checked against plain Python versions of the same rules.

The Python versions process rows one at a time in the obvious way (a
sequential replay of the change feed, a character-by-character CSV reader),
independently of how the jobs express them in Spark.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pawledger.plans import loads, maintenance
from pawledger.sources.tables import read_table
from tests.helpers import canonical

CONTACT_FIELDS = ("email", "phone", "street_address", "city")


def replay_contact_feed(owners: list[dict], changes: list[dict], as_of: dt.date) -> list[tuple]:
    """Apply each distinct message in (changed_at, change_id) order to a dict of owners."""
    current = {o["owner_id"]: dict(o) for o in owners}
    seen, touched = set(), set()
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        if c["owner_id"] not in current:
            continue
        if c["op"] == "delete":
            del current[c["owner_id"]]
            continue
        for f in CONTACT_FIELDS:
            if c[f] is not None:
                current[c["owner_id"]][f] = c[f]
        touched.add(c["owner_id"])
    stamp = dt.datetime(as_of.year, as_of.month, as_of.day)
    out = []
    for code, row in current.items():
        if code in touched:
            row["data_last_updated"] = stamp
        out.append(tuple(row.values()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contact_merge_equals_sequential_replay(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    as_of = dt.date(2026, 1, 2)
    base = [r.asDict() for r in loads.load_owners(spark, data_dir).collect()]
    changes = [r.asDict() for r in read_table(spark, data_dir, "contact_updates").collect()]
    expected = replay_contact_feed(base, changes, as_of)
    got = maintenance.apply_contact_updates(spark, data_dir, as_of).collect()
    assert canonical(got) == canonical(expected)


def read_csv_line(line: str) -> list[tuple[str, bool]] | None:
    """Fields of one CSV line as (text, was_quoted), or None when the line is malformed."""
    fields, text, quoted, i, state = [], "", False, 0, "start"
    while i < len(line):
        ch = line[i]
        if state == "start":
            if ch == '"':
                state, quoted = "quoted", True
            elif ch == ",":
                fields.append((text, quoted))
                text, quoted = "", False
            else:
                text, state = ch, "bare"
        elif state == "bare":
            if ch == ",":
                fields.append((text, quoted))
                text, quoted, state = "", False, "start"
            elif ch == '"':
                return None
            else:
                text += ch
        elif state == "quoted":
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    text += '"'
                    i += 1
                else:
                    state = "closed"
            else:
                text += ch
        elif state == "closed":
            if ch != ",":
                return None
            fields.append((text, quoted))
            text, quoted, state = "", False, "start"
        i += 1
    if state == "quoted":
        return None
    fields.append((text, quoted))
    return fields


def intake_by_hand(lines: list[tuple], start: int, as_of: dt.date) -> list[tuple]:
    by_file = {}
    for file_name, line_no, line in set(lines):
        by_file.setdefault(file_name, []).append((line_no, line))
    accepted = []
    for file_name, rows in by_file.items():
        parsed, ok = [], True
        for line_no, line in sorted(rows):
            if line_no == 1:
                continue
            fields = read_csv_line(line[:-1] if line.endswith("\r") else line)
            if fields is None or len(fields) != 6:
                ok = False
                break
            values = [text if quoted or text != "" else None for text, quoted in fields]
            age = values[4]
            if age is not None:
                stripped = age.strip()
                digits = stripped[1:] if stripped[:1] in "+-" else stripped
                if not digits.isdigit() or not -2 ** 31 <= int(stripped) < 2 ** 31 or stripped != age.strip():
                    ok = False
                    break
                values[4] = int(stripped)
            parsed.append((file_name, line_no, values))
        if ok:
            accepted += parsed
    accepted.sort(key=lambda r: (r[0], r[1]))
    return [(start + i + 1, *values, as_of, file_name, line_no)
            for i, (file_name, line_no, values) in enumerate(accepted)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_intake_equals_character_reader(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    as_of = dt.date(2026, 1, 2)
    lines = [tuple(r) for r in read_table(spark, data_dir, "intake_lines").collect()]
    start = read_table(spark, data_dir, "patients").agg({"pet_id": "max"}).first()[0]
    expected = intake_by_hand(lines, start, as_of)
    got = loads.load_intake_files(spark, data_dir, as_of).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_character_reader_agrees_on_awkward_lines():
    # Made-up lines, some malformed on purpose.
    assert read_csv_line('a,"b,c",""') == [("a", False), ("b,c", True), ("", True)]
    assert read_csv_line('a,b"c') is None
    assert read_csv_line('"a"b') is None
    assert read_csv_line('"open') is None


def ignored_by_replay(owners: list[dict], changes: list[dict]) -> list[int]:
    """Change ids that find no owner when applied in (changed_at, change_id) order."""
    present = {o["owner_id"] for o in owners}
    seen, ignored = set(), []
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        if c["owner_id"] not in present:
            ignored.append(c["change_id"])
        elif c["op"] == "delete":
            present.discard(c["owner_id"])
    return sorted(ignored)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ignored_changes_equal_sequential_replay(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    base = [r.asDict() for r in loads.load_owners(spark, data_dir).collect()]
    changes = [r.asDict() for r in read_table(spark, data_dir, "contact_updates").collect()]
    got = sorted(r.change_id for r in maintenance.ignored_contact_changes(spark, data_dir).collect())
    assert got == ignored_by_replay(base, changes)


def rejected_by_hand(lines: list[tuple]) -> list[tuple]:
    """(file, first bad line, rule) for every file with a bad data line."""
    by_file = {}
    for file_name, line_no, line in set(lines):
        by_file.setdefault(file_name, []).append((line_no, line))
    out = []
    for file_name, rows in by_file.items():
        for line_no, line in sorted(rows):
            if line_no == 1:
                continue
            fields = read_csv_line(line[:-1] if line.endswith("\r") else line)
            if fields is None:
                rule = "malformed_csv"
            elif len(fields) != 6:
                rule = "field_count"
            else:
                text, quoted = fields[4]
                age = text if quoted or text != "" else None
                stripped = None if age is None else age.strip()
                digits = None if stripped is None else (stripped[1:] if stripped[:1] in "+-" else stripped)
                bad = age is not None and (not digits.isdigit() or not -2 ** 31 <= int(stripped) < 2 ** 31)
                rule = "age_not_integer" if bad else None
            if rule:
                out.append((file_name, line_no, rule))
                break
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_intake_files_equal_character_reader(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    lines = [tuple(r) for r in read_table(spark, data_dir, "intake_lines").collect()]
    got = sorted(tuple(r) for r in loads.rejected_intake_files(spark, data_dir).collect())
    assert got == rejected_by_hand(lines)
