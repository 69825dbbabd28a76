"""Fixed-width station history files.

Each file starts with a preamble (22 lines); the records after it hold fields
at fixed character positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import DECIMAL_PATTERN, fixed_field, plain_decimal
from tessera.sources.lines import skip_preamble

PREAMBLE_LINES = 22
# Record layout: (column, first character, end character), 0-based, end excluded.
STATION_FIELDS = [
    ("usaf", 0, 6),
    ("name", 13, 42),
    ("country", 43, 45),
    ("elevation", 74, 81),
]
RECORD_LENGTH = 81


def parse_fixed_width(numbered: DataFrame, fields: list[tuple[str, int, int, str]], keep=("path", "line_no")) -> DataFrame:
    """Typed columns cut from fixed character positions of ``line``.

    A field is (name, start, end, type) with 0-based positions, end excluded;
    fields are trimmed, empty or cut-off ones are NULL, numbers are plain
    decimals or NULL.
    """
    exprs = [F.col(k) for k in keep]
    for name, start, end, type_name in fields:
        raw = fixed_field("line", start, end)
        exprs.append((plain_decimal(raw) if type_name == "double" else raw).alias(name))
    return numbered.select(*exprs)


def parse_stations(numbered: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Station records: ``path, line_no, usaf, name, country, elevation``."""
    fields = [(n, s, e, "double" if n == "elevation" else "string") for n, s, e in STATION_FIELDS]
    return parse_fixed_width(skip_preamble(numbered, preamble), fields)


def validate_stations(numbered: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Records with their failed checks: ``path, line_no, problems, line``.

    'short' under 81 characters; 'elevation' when characters 74-81 exist, are
    not blank and are not a signed decimal; 'usaf' when characters 0-6 are not
    six digits. ``problems`` is sorted, empty when clean.
    """
    line = F.col("line")
    elev = F.trim(F.substring(line, 75, 7))
    checks = F.array(
        F.when((F.length(line) >= RECORD_LENGTH) & (elev != "") & ~elev.rlike(DECIMAL_PATTERN), F.lit("elevation")),
        F.when(F.length(line) < RECORD_LENGTH, F.lit("short")),
        F.when(~F.substring(line, 1, 6).rlike("^[0-9]{6}$"), F.lit("usaf")),
    )
    return skip_preamble(numbered, preamble).select(
        "path", "line_no", F.array_compact(checks).alias("problems"), "line"
    )


def _duck_field(start: int, end: int) -> str:
    return f"CASE WHEN length(line) >= {end} THEN nullif(trim(substr(line, {start + 1}, {end - start})), '') END"


STATIONS_SQL = f"""
SELECT path, line_no, {_duck_field(0, 6)} AS usaf, {_duck_field(13, 42)} AS name,
  {_duck_field(43, 45)} AS country,
  CASE WHEN regexp_matches({_duck_field(74, 81)}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
       THEN TRY_CAST({_duck_field(74, 81)} AS DOUBLE) END AS elevation
FROM station_lines WHERE line_no > 22
"""
STATION_VALIDATION_SQL = """
SELECT path, line_no, list_filter([
  CASE WHEN length(line) >= 81 AND trim(substr(line, 75, 7)) <> ''
        AND NOT regexp_matches(trim(substr(line, 75, 7)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
       THEN 'elevation' END,
  CASE WHEN length(line) < 81 THEN 'short' END,
  CASE WHEN NOT regexp_matches(substr(line, 1, 6), '^[0-9]{6}$') THEN 'usaf' END
], lambda x: x IS NOT NULL) AS problems
FROM station_lines WHERE line_no > 22
"""
