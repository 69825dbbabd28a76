"""Tab-separated edge files: ``src<TAB>dst`` lines with '#' comments.

Node ids are exact text: '012' and '12' are different nodes, and no blank is
trimmed. Repeated edges and self-loops are edges like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fields():
    return F.split(F.col("line"), "\t", -1)


def parse_edges(lines: DataFrame) -> DataFrame:
    """Edges of edge-file lines: ``src, dst``.

    Comment lines give no row; fields after the second are ignored; a line
    without two non-empty tab-separated fields is dropped.
    """
    f = _fields()
    parsed = lines.filter(~F.col("line").startswith("#")).select(
        F.get(f, 0).alias("src"), F.get(f, 1).alias("dst")
    )
    return parsed.filter(
        F.col("dst").isNotNull() & (F.col("src") != "") & (F.col("dst") != "")
    )


def validate_edges(lines: DataFrame) -> DataFrame:
    """Every non-comment line with the first failed check: ``path, line, reason``.

    ``reason`` is NULL for a clean edge, else 'empty', 'no_tab', 'empty_field'
    or 'extra_fields' (checked in that order; an 'extra_fields' line still
    yields an edge).
    """
    f = _fields()
    n = F.size(f)
    reason = (
        F.when(F.col("line") == "", "empty")
        .when(~F.col("line").contains("\t"), "no_tab")
        .when((F.get(f, 0) == "") | (F.get(f, 1) == ""), "empty_field")
        .when(n > 2, "extra_fields")
    )
    return lines.filter(~F.col("line").startswith("#")).select(
        "path", "line", reason.alias("reason")
    )


# DuckDB statements stating the same results over the stored line table.
EDGES_SQL = """
SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst
FROM edge_lines
WHERE NOT starts_with(line, '#') AND contains(line, chr(9))
  AND split_part(line, chr(9), 1) <> '' AND split_part(line, chr(9), 2) <> ''
"""
EDGE_VALIDATION_SQL = """
SELECT path, line,
  CASE WHEN line = '' THEN 'empty'
       WHEN NOT contains(line, chr(9)) THEN 'no_tab'
       WHEN split_part(line, chr(9), 1) = '' OR split_part(line, chr(9), 2) = '' THEN 'empty_field'
       WHEN len(string_split(line, chr(9))) > 2 THEN 'extra_fields'
  END AS reason
FROM edge_lines WHERE NOT starts_with(line, '#')
"""
