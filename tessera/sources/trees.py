"""';'-separated tree inventory files.

A record is a line starting with '('; header lines are not records wherever
they occur. Fields are split at ';' with no quoting.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import nonempty, plain_decimal, plain_integer

# Field order of an inventory line, 0-based.
TREE_COLUMNS = [
    "geopoint", "district", "genus", "species", "family", "year", "height",
    "circumference", "address", "common_name", "variety", "object_id", "site",
]
_INTEGER = {"district": "int", "year": "int", "object_id": "bigint"}
_DECIMAL = {"height", "circumference"}


def parse_delimited(
    lines: DataFrame,
    fields: list[tuple[str, int, str]],
    sep: str = ";",
    keep_prefix: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed columns taken by position from separated lines, without quoting.

    A field is (name, 0-based position, type); ``int``/``bigint`` and
    ``double`` fields must be plain numbers (blanks around allowed), text
    fields are kept as written; empty or missing fields are NULL. With
    ``keep_prefix`` only lines starting with it are records.
    """
    if keep_prefix is not None:
        lines = lines.filter(F.col("line").startswith(keep_prefix))
    parts = F.split(F.col("line"), re.escape(sep), -1)
    exprs = [F.col(k) for k in keep]
    for name, pos, type_name in fields:
        raw = F.get(parts, pos)
        if type_name in ("int", "bigint"):
            value = plain_integer(raw, type_name)
        elif type_name == "double":
            value = plain_decimal(raw)
        else:
            value = nonempty(raw)
        exprs.append(value.alias(name))
    return lines.select(*exprs)


def record_lines(lines: DataFrame) -> DataFrame:
    """Only the record lines (starting with '(')."""
    return lines.filter(F.col("line").startswith("("))


def _type_of(name: str) -> str:
    return _INTEGER.get(name, "double" if name in _DECIMAL else "string")


def parse_trees(lines: DataFrame, columns: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed tree records of inventory lines.

    ``columns`` selects fields (all 13 by default) so unused ones are never
    parsed; ``keep`` passes input columns such as ``path`` or ``line`` through.
    Text fields are kept as written, empty or missing ones are NULL; numbers
    that are not plain numbers are NULL.
    """
    wanted = columns or TREE_COLUMNS
    fields = [(name, TREE_COLUMNS.index(name), _type_of(name)) for name in wanted]
    return parse_delimited(lines, fields, sep=";", keep_prefix="(", keep=keep)


def validate_trees(lines: DataFrame) -> DataFrame:
    """Every record line with its failed checks: ``path, line, n_fields, problems``.

    Checks: 'short' (under 13 fields), 'district' and 'year' (non-empty but not
    an integer), 'height' (non-empty but not a plain decimal), 'object_id'
    (missing, empty or not an integer). ``problems`` is sorted, empty when clean.
    """
    f = F.split(F.col("line"), ";", -1)
    n = F.size(f)

    def bad_int(i, type_name="int"):
        raw = F.get(f, i)
        return (F.coalesce(raw, F.lit("")) != "") & plain_integer(raw, type_name).isNull()

    raw_height = F.get(f, 6)
    checks = F.array(
        F.when(n < 13, F.lit("short")),
        F.when(bad_int(1), F.lit("district")),
        F.when(bad_int(5), F.lit("year")),
        F.when((F.coalesce(raw_height, F.lit("")) != "") & plain_decimal(raw_height).isNull(), F.lit("height")),
        F.when(plain_integer(F.get(f, 11), "bigint").isNull(), F.lit("object_id")),
    )
    return record_lines(lines).select(
        "path", "line", n.cast("int").alias("n_fields"), F.array_sort(F.array_compact(checks)).alias("problems")
    )


# DuckDB: the typed records, stated field by field.
def _duck_int(i: int, t: str = "INTEGER") -> str:
    raw = f"trim(string_split(line, ';')[{i + 1}])"
    return f"CASE WHEN regexp_matches({raw}, '^[+-]?[0-9]+$') THEN TRY_CAST({raw} AS {t}) END"


def _duck_dec(i: int) -> str:
    raw = f"trim(string_split(line, ';')[{i + 1}])"
    return (
        f"CASE WHEN regexp_matches({raw}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
        f"THEN TRY_CAST({raw} AS DOUBLE) END"
    )


def _duck_text(i: int) -> str:
    return f"nullif(string_split(line, ';')[{i + 1}], '')"


TREES_SQL = f"""
SELECT path, line,
  {_duck_text(0)} AS geopoint, {_duck_int(1)} AS district, {_duck_text(2)} AS genus,
  {_duck_text(3)} AS species, {_duck_text(4)} AS family, {_duck_int(5)} AS year,
  {_duck_dec(6)} AS height, {_duck_dec(7)} AS circumference, {_duck_text(8)} AS address,
  {_duck_text(9)} AS common_name, {_duck_text(10)} AS variety, {_duck_int(11, 'BIGINT')} AS object_id,
  {_duck_text(12)} AS site
FROM tree_lines WHERE starts_with(line, '(')
"""
TREE_SCAN_SQL = f"""
SELECT geopoint, district, genus, species, family, year, height, circumference, address,
       common_name, variety, object_id, site
FROM ({TREES_SQL})
"""
TREE_VALIDATION_SQL = f"""
SELECT path, line, CAST(len(string_split(line, ';')) AS INTEGER) AS n_fields,
  list_sort(list_filter([
    CASE WHEN len(string_split(line, ';')) < 13 THEN 'short' END,
    CASE WHEN coalesce(string_split(line, ';')[2], '') <> '' AND ({_duck_int(1)}) IS NULL THEN 'district' END,
    CASE WHEN coalesce(string_split(line, ';')[6], '') <> '' AND ({_duck_int(5)}) IS NULL THEN 'year' END,
    CASE WHEN coalesce(string_split(line, ';')[7], '') <> '' AND ({_duck_dec(6)}) IS NULL THEN 'height' END,
    CASE WHEN ({_duck_int(11, 'BIGINT')}) IS NULL THEN 'object_id' END
  ], lambda x: x IS NOT NULL)) AS problems
FROM tree_lines WHERE starts_with(line, '(')
"""
