"""Text codecs as Column expressions: CSV lines, record literals and dump fields.

All parsing and formatting here is done with Spark's built-in string and
regular-expression functions, so it runs in the JVM on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One CSV field: a double-quoted field with doubled inner quotes, or a run of
# characters without comma or quote. Possessive runs keep the matcher from
# backtracking, which would exhaust the stack on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
CSV_LINE_PATTERN = rf"^{_CSV_FIELD}(?:,{_CSV_FIELD})*+$"
CSV_FIELD_PATTERN = rf",({_CSV_FIELD})"


def csv_is_well_formed(line: Column) -> Column:
    """True when the whole line splits into comma-separated CSV fields."""
    return line.rlike(CSV_LINE_PATTERN)


def csv_fields(line: Column) -> Column:
    """The raw fields of a well-formed CSV line, quotes still on."""
    # With a comma put in front, every field follows a comma, an empty first one too.
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)


def csv_value(raw: Column) -> Column:
    """Decode one raw CSV field: unquoted empty is NULL, quoted text is unquoted
    with doubled quotes halved (so a quoted empty field is an empty string)."""
    quoted = raw.startswith('"')
    inner = F.regexp_replace(F.substring(raw, 2, 1 << 30), '"$', "")
    unquoted = F.regexp_replace(inner, '""', '"')
    return F.when(quoted, unquoted).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def drop_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


# ---------------------------------------------------------------- record literals

def record_field(value: Column) -> Column:
    """One field of a record literal ``(a,"b c",d)``.

    NULL is written as nothing; a field that is empty or holds a space,
    comma, quote, parenthesis or backslash is double-quoted with quotes and
    backslashes doubled.
    """
    text = value.cast("string")
    needs_quotes = (text == "") | text.rlike(r'[\s,"()\\]')
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), '"', '""')
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"'))) \
        .otherwise(text)


def record_literal(struct_col: Column, fields: list[str]) -> Column:
    """A struct as ``(f1,f2,...)``; a NULL struct gives NULL."""
    body = F.concat_ws(",", *[record_field(struct_col.getField(f)) for f in fields])
    return F.when(struct_col.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.lit("("), body, F.lit(")")))


# A record field: quoted (with doubled quotes or backslashes inside) or bare.
_RECORD_FIELD = r'(?:"[^"\\]*+(?:(?:""|\\.)[^"\\]*+)*+"|[^,"()]*+)'
RECORD_FIELD_PATTERN = rf",({_RECORD_FIELD})"


def parse_record_literal(text: Column, struct_type: T.StructType) -> Column:
    """Parse ``(f1,f2,...)`` back into a struct of strings cast to ``struct_type``.

    An empty unquoted field is NULL; a quoted field is unquoted with doubled
    quotes and backslashes halved, so a quoted empty field stays empty.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.substring(text, 2, 1 << 30)), F.lit(RECORD_FIELD_PATTERN), 1)
    values = []
    for i, field in enumerate(struct_type.fields):
        r = F.element_at(raw, i + 1)
        quoted = r.startswith('"')
        inner = F.regexp_replace(F.substring(r, 2, 1 << 30), '"$', "")
        unescaped = F.regexp_replace(F.regexp_replace(inner, '""', '"'), r"\\\\", r"\\")
        value = F.when(quoted, unescaped).when(r == "", F.lit(None).cast("string")).otherwise(r)
        values.append(value.cast(field.dataType).alias(field.name))
    return F.when(text.isNull(), F.lit(None).cast(struct_type)).otherwise(F.struct(*values))


# ---------------------------------------------------------------- dump fields

def dump_escape(value: Column) -> Column:
    """A value in a tab-separated dump line: NULL is ``\\N``; backslash, tab,
    newline and carriage return are escaped with a backslash."""
    text = value.cast("string")
    escaped = text
    for plain, code in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        escaped = F.replace(escaped, F.lit(plain), F.lit(code))
    return F.coalesce(escaped, F.lit("\\N"))


def dump_unescape(field: Column) -> Column:
    """Inverse of ``dump_escape``; decodes escapes after the line is split on tabs.

    Each escape is decoded in one left-to-right pass, so ``\\\\t`` (an escaped
    backslash followed by t) stays a backslash and a t.
    """
    # Split on escaped backslashes first: what remains between them holds only
    # single-character escapes, and the pieces are rejoined with one backslash.
    def decode(piece):
        piece = F.regexp_replace(piece, r"\\t", "\t")
        piece = F.regexp_replace(piece, r"\\n", "\n")
        return F.regexp_replace(piece, r"\\r", "\r")

    step = F.array_join(F.transform(F.split(field, r"\\\\"), decode), "\\")
    # Most fields hold no escape and are taken as they are.
    return F.when(~field.contains("\\"), field).when(field != "\\N", step)
