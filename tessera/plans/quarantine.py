"""Validation jobs: label raw lines, write a quarantine and the clean output.

Lines are labelled once and written once, partitioned by status
(``status=clean`` / ``status=flagged``): the flagged partition is the
quarantine. The clean output is derived from the clean partition only, so the
input is scanned a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.edges import parse_edges, validate_edges
from tessera.sources.results import read_results, write_results
from tessera.sources.stations import validate_stations
from tessera.sources.trees import parse_trees, validate_trees

EDGE_CHECK_SCHEMA = "path string, line string, reason string"
TREE_CHECK_SCHEMA = "path string, line string, n_fields int, problems array<string>"
STATION_CHECK_SCHEMA = "path string, line_no bigint, problems array<string>, line string"


def _stored_last(schema: str) -> str:
    """The schema with ``line`` moved last: the last field takes the rest of a saved line, tabs included."""
    fields = [f.strip() for f in schema.split(",")]
    return ", ".join([f for f in fields if not f.startswith("line ")] + [f for f in fields if f.startswith("line ")])


def _write_checked(spark: SparkSession, labelled: DataFrame, flagged, out_dir: str, schema: str) -> DataFrame:
    status = F.when(flagged, F.lit("flagged")).otherwise(F.lit("clean")).alias("status")
    stored = _stored_last(schema)
    names = [f.split()[0] for f in stored.split(", ")]
    write_results(labelled.select(*names, status), f"{out_dir}/checked", partition_by="status")
    back = read_results(spark, f"{out_dir}/checked", stored, keep_empty=("line",))
    return back.select(*labelled.columns)


def run_edge_validation_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Label edge lines, write the quarantine and the usable edges; returns ``path, line, reason``.

    Lines with reason 'extra_fields' are quarantined with their reason and
    still yield an edge.
    """
    checked = _write_checked(spark, validate_edges(lines), F.col("reason").isNotNull(), out_dir, EDGE_CHECK_SCHEMA)
    usable = checked.filter(F.col("reason").isNull() | (F.col("reason") == "extra_fields"))
    # Rows as stored (path, reason, line); parsing needs only the line.
    write_results(parse_edges(usable.select("path", "line")), f"{out_dir}/edges")
    return checked


def run_tree_validation_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Label record lines, write the quarantine and the clean typed records."""
    labelled = validate_trees(lines)
    checked = _write_checked(spark, labelled, F.size("problems") > 0, out_dir, TREE_CHECK_SCHEMA)
    stored = _stored_last(TREE_CHECK_SCHEMA)
    clean = read_results(spark, f"{out_dir}/checked", stored, where="status = 'clean'", keep_empty=("line",))
    write_results(parse_trees(clean), f"{out_dir}/records")
    return checked


def run_station_validation_job(spark: SparkSession, numbered: DataFrame, out_dir: str) -> DataFrame:
    """Label station records after the preamble and write the flagged ones, line included, as a quarantine."""
    checked = _write_checked(spark, validate_stations(numbered), F.size("problems") > 0, out_dir, STATION_CHECK_SCHEMA)
    return checked.drop("line")
