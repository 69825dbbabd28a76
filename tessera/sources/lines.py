"""Readers that deliver files as rows of lines.

Every parser in this package works on a DataFrame of ``(path, line)`` rows, so
the same code runs on files read here and on line tables stored elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text files under ``path``: ``path, line``.

    Line terminators are removed; hidden files (names starting with '.' or '_')
    are skipped by Spark's file listing.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines with their 1-based number within their file: ``path, line_no, line``.

    Files are split across tasks as usual. Each row is tagged with its position
    inside its split before any shuffle; a small per-split table (one row per
    split) then gives the number of lines in the earlier splits of the same file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    tagged = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = tagged.groupBy("path", "block_start").agg(
        F.count("*").alias("n_rows"), F.min("row_id").alias("first_id")
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "path",
        "block_start",
        "first_id",
        F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("lines_before"),
    )
    return tagged.join(offsets, ["path", "block_start"]).select(
        "path",
        (F.col("lines_before") + (F.col("row_id") - F.col("first_id")) + 1).alias("line_no"),
        "line",
    )


def filter_prefix(lines: DataFrame, prefix: str, keep: bool = True, col: str = "line") -> DataFrame:
    """Rows whose ``col`` starts with ``prefix`` (or, with ``keep=False``, all others)."""
    starts = F.col(col).startswith(prefix)
    return lines.filter(starts if keep else ~starts)


def skip_preamble(numbered: DataFrame, n: int = 22) -> DataFrame:
    """Drop the first ``n`` lines of every file of a numbered line table."""
    return numbered.filter(F.col("line_no") > n)


# DuckDB statements stating the same results over the stored line tables.
PREFIX_FILTER_SQL = "SELECT path, line FROM tree_lines WHERE starts_with(line, '(')"
SKIP_PREAMBLE_SQL = "SELECT path, line_no, line FROM station_lines WHERE line_no > 22"
