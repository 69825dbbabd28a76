"""Reports over station records (see ``tessera.sources.stations``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parse import fixed_field

# Elevation value that marks an unknown elevation.
UNKNOWN_ELEVATION = -999.9
# Begin and end dates of a record: (column, first character, end character), 0-based, end excluded.
DATE_FIELDS = [("begin_date", 82, 90), ("end_date", 91, 99)]


def per_country(stations: DataFrame) -> DataFrame:
    """``country, n, n_with_elevation``; NULL country is one group."""
    return stations.groupBy("country").agg(
        F.count("*").alias("n"), F.count("elevation").alias("n_with_elevation")
    )


def elevation_extremes(stations: DataFrame) -> DataFrame:
    """``country, min_elevation, max_elevation, highest_usaf`` per known country.

    The unknown marker counts as NULL. The highest station is picked with
    ``min_by`` on (-elevation, path, line_no): one aggregate, partial per task.
    """
    known = stations.select(
        "country", "usaf", "path", "line_no",
        F.when(F.col("elevation") != UNKNOWN_ELEVATION, F.col("elevation")).alias("elevation"),
    ).filter(F.col("country").isNotNull() & F.col("elevation").isNotNull())
    order = F.struct(-F.col("elevation"), F.col("path"), F.col("line_no"))
    return known.groupBy("country").agg(
        F.min("elevation").alias("min_elevation"),
        F.max("elevation").alias("max_elevation"),
        F.min_by("usaf", order).alias("highest_usaf"),
    )


def code_collisions(stations: DataFrame) -> DataFrame:
    """``usaf, n, names``: codes used by two or more records, with their distinct names."""
    return (
        stations.filter(F.col("usaf").isNotNull())
        .groupBy("usaf")
        .agg(F.count("*").alias("n"), F.array_sort(F.collect_set("name")).alias("names"))
        .filter(F.col("n") >= 2)
    )


def _yyyymmdd(raw):
    return F.when(raw.rlike("^[0-9]{8}$"), F.try_to_date(raw, "yyyyMMdd"))


def active_spans(records: DataFrame) -> DataFrame:
    """``path, line_no, usaf, begin_date, end_date, active_days, dates_ok`` per station record.

    ``records`` are numbered lines after the preamble; other columns of theirs are kept at the end. Dates are eight digits
    (``YYYYMMDD``) that form a real calendar date, else NULL; ``active_days``
    is end minus begin when both are known; ``dates_ok`` is true when both are
    known and the end is not before the begin.
    """
    dates = {name: _yyyymmdd(fixed_field("line", start, end)) for name, start, end in DATE_FIELDS}
    others = [c for c in records.columns if c not in ("path", "line_no", "line")]
    out = records.select(
        "path", "line_no", fixed_field("line", 0, 6).alias("usaf"),
        dates["begin_date"].alias("begin_date"), dates["end_date"].alias("end_date"), *others,
    )
    both = F.col("begin_date").isNotNull() & F.col("end_date").isNotNull()
    return out.select(
        "path", "line_no", "usaf", "begin_date", "end_date",
        F.when(both, F.datediff("end_date", "begin_date")).alias("active_days"),
        (both & (F.col("end_date") >= F.col("begin_date"))).alias("dates_ok"),
        *others,
    )


def coverage_per_year(spans: DataFrame) -> DataFrame:
    """``country, year, n_stations`` from ``active_spans`` with ``country``.

    A record counts once in every calendar year from its begin to its end, both included; records whose
    dates can't be used are left out.
    """
    years = F.explode(F.sequence(F.year("begin_date"), F.year("end_date"))).alias("year")
    return spans.filter("dates_ok").select("country", years).groupBy("country", "year").agg(F.count("*").alias("n_stations"))
