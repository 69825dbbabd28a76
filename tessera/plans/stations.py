"""Station reports over the stored fixed-width lines (``station_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import fixed_field
from tessera.operators import places, stations as ops
from tessera.plans.quarantine import run_station_validation_job
from tessera.plans.storage import scratch_path
from tessera.plans.tables import table
from tessera.sources.lines import SKIP_PREAMBLE_SQL, skip_preamble as drop_preamble
from tessera.sources.stations import STATION_VALIDATION_SQL, STATIONS_SQL, parse_stations
from tessera.sources.trees import parse_trees


def _lines(spark, tables_dir):
    return table(spark, tables_dir, "station_lines")


def skip_preamble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line_no, line`` after each file's 22-line preamble."""
    return drop_preamble(_lines(spark, tables_dir), 22)


def station_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line_no, usaf, name, country, elevation``."""
    return parse_stations(_lines(spark, tables_dir))


def station_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line_no, problems``; writes the flagged records as a quarantine."""
    return run_station_validation_job(spark, _lines(spark, tables_dir), scratch_path(spark, "station-check"))


def stations_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``country, n, n_with_elevation``."""
    return ops.per_country(station_listing(spark, tables_dir))


def elevation_extremes_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``country, min_elevation, max_elevation, highest_usaf``."""
    return ops.elevation_extremes(station_listing(spark, tables_dir))


def usaf_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``usaf, n, names``."""
    return ops.code_collisions(station_listing(spark, tables_dir))


def station_coverage_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``country, year, n_stations``: the records in operation in each year."""
    records = drop_preamble(_lines(spark, tables_dir), 22).withColumn("country", F.nullif(fixed_field("line", 43, 45), F.lit("")))
    return ops.coverage_per_year(ops.active_spans(records))


def station_active_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line_no, usaf, begin_date, end_date, active_days, dates_ok`` per station record."""
    return ops.active_spans(drop_preamble(_lines(spark, tables_dir), 22))


def nearest_station_per_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, line, station_path, station_line_no, km``: the station record nearest to each tree record."""
    trees = parse_trees(table(spark, tables_dir, "tree_lines"), ["geopoint"], keep=("path", "line"))
    trees = trees.select("path", "line", places.tree_position(F.col("geopoint")).alias("at"))
    records = drop_preamble(_lines(spark, tables_dir), 22)
    sites = records.select(places.station_position("line").alias("at"), F.struct("path", "line_no").alias("site"))
    found = places.attach_nearest(trees, sites)
    return found.select("path", "line", F.col("site.path").alias("station_path"), F.col("site.line_no").alias("station_line_no"), "km")


# DuckDB statements stating the same results.
SKIP_PREAMBLE_CHECK_SQL = SKIP_PREAMBLE_SQL
STATION_LISTING_SQL = STATIONS_SQL
STATION_VALIDATION_CHECK_SQL = STATION_VALIDATION_SQL
PER_COUNTRY_SQL = f"SELECT country, count(*) AS n, count(elevation) AS n_with_elevation FROM ({STATIONS_SQL}) GROUP BY country"
ELEVATION_EXTREMES_SQL = f"""
WITH s AS (SELECT country, usaf, path, line_no, CASE WHEN elevation <> -999.9 THEN elevation END AS elevation
           FROM ({STATIONS_SQL}))
SELECT country, min(elevation) AS min_elevation, max(elevation) AS max_elevation,
       arg_min(usaf, (-elevation, path, line_no)) AS highest_usaf
FROM s WHERE country IS NOT NULL AND elevation IS NOT NULL GROUP BY country
"""
USAF_COLLISIONS_SQL = f"""
SELECT usaf, count(*) AS n, coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names
FROM ({STATIONS_SQL}) WHERE usaf IS NOT NULL GROUP BY usaf HAVING count(*) >= 2
"""
_BEGIN = "CASE WHEN length(line) >= 90 THEN nullif(trim(substr(line, 83, 8)), '') END"
_END = "CASE WHEN length(line) >= 99 THEN nullif(trim(substr(line, 92, 8)), '') END"
ACTIVE_SPANS_SQL = f"""
WITH d AS (
  SELECT path, line_no, CASE WHEN length(line) >= 6 THEN nullif(trim(substr(line, 1, 6)), '') END AS usaf,
    CASE WHEN regexp_matches({_BEGIN}, '^[0-9]{{8}}$') THEN CAST(try_strptime({_BEGIN}, '%Y%m%d') AS DATE) END AS begin_date,
    CASE WHEN regexp_matches({_END}, '^[0-9]{{8}}$') THEN CAST(try_strptime({_END}, '%Y%m%d') AS DATE) END AS end_date
  FROM station_lines WHERE line_no > 22)
SELECT path, line_no, usaf, begin_date, end_date,
  CASE WHEN begin_date IS NOT NULL AND end_date IS NOT NULL
       THEN CAST(date_diff('day', begin_date, end_date) AS INTEGER) END AS active_days,
  coalesce(begin_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= begin_date, false) AS dates_ok
FROM d
"""
STATION_COVERAGE_SQL = f"""
SELECT s.country, CAST(y.year AS INTEGER) AS year, count(*) AS n_stations
FROM ({ACTIVE_SPANS_SQL}) a JOIN ({STATIONS_SQL}) s USING (path, line_no), range(1, 10000) y(year)
WHERE a.dates_ok AND y.year BETWEEN year(a.begin_date) AND year(a.end_date) GROUP BY ALL
"""
_NUMBER = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
_TREE_POINT = f"regexp_extract(split_part(line, ';', 1), '^[(] *({_NUMBER}) *, *({_NUMBER}) *[)]$', ['lat', 'lon'])"
_STATION_POINT = "CASE WHEN length(line) >= 73 THEN {'lat': trim(substr(line, 58, 7)), 'lon': trim(substr(line, 66, 8))} END"
_IN_RANGE = "CASE WHEN abs(TRY_CAST(p.lat AS DOUBLE)) <= 90 AND abs(TRY_CAST(p.lon AS DOUBLE)) <= 180 THEN {'lat': radians(TRY_CAST(p.lat AS DOUBLE)), 'lon': radians(TRY_CAST(p.lon AS DOUBLE))} END"
NEAREST_STATION_SQL = f"""
WITH t AS (SELECT path, line, {_IN_RANGE} AS p FROM (SELECT path, line, {_TREE_POINT} AS p FROM tree_lines WHERE starts_with(line, '('))),
s AS (SELECT path, line_no, {_IN_RANGE} AS p FROM (SELECT path, line_no, {_STATION_POINT} AS p FROM station_lines WHERE line_no > 22)),
d AS (SELECT t.p, s.path, s.line_no, 2 * 6371 * asin(sqrt(least(1.0, pow(sin((t.p.lat - s.p.lat) / 2), 2)
        + cos(t.p.lat) * cos(s.p.lat) * pow(sin((t.p.lon - s.p.lon) / 2), 2)))) AS km
      FROM (SELECT DISTINCT p FROM t WHERE p IS NOT NULL) t, s WHERE s.p IS NOT NULL),
n AS (SELECT p, arg_min({{'path': path, 'line_no': line_no, 'km': km}}, (round(km, 6), path, line_no)) AS s FROM d GROUP BY p)
SELECT t.path, t.line, n.s.path AS station_path, n.s.line_no AS station_line_no, n.s.km AS km FROM t LEFT JOIN n USING (p)
"""
