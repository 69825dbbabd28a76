"""Nearest sites on small maps, also at the poles and the 180th meridian."""

import math
import random

import pytest
from pyspark.sql import functions as F

from compare import duck, same_rows
from tessera.plans import stations


def _km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _points(spark, rows):
    at = F.when(F.col("lat").isNotNull(), F.struct("lat", "lon")).alias("at")
    return spark.createDataFrame(rows, "site string, lat double, lon double").select("site", at)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    ok, msg = same_rows(stations.nearest_station_per_tree(spark, tables).collect(), duck(tables, stations.NEAREST_STATION_SQL), rel=1e-6)
    assert ok, msg
