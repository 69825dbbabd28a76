"""Updating the saved tree register."""

from tessera.operators.trees import current_records
from tessera.plans.jobs import run_register_update

SCHEMA = "object_id bigint, genus string, height double"


def _changes(found):
    return {r.object_id: (r.change, r.fields) for r in found.collect()}


def test_added_removed_and_changed_trees(spark, out_dir):
    old = spark.createDataFrame([(1, "Acer", 3.0), (2, "Acer", None), (3, None, None), (4, "Tilia", 1.0)], SCHEMA)
    new = spark.createDataFrame([(1, "Acer", 3.0), (2, None, 2.0), (3, None, None), (5, "Tilia", 1.0)], SCHEMA)
    expected = {1: ("same", []), 2: ("changed", ["genus", "height"]), 3: ("same", []), 4: ("removed", []), 5: ("added", [])}
    assert _changes(run_register_update(spark, old, new, out_dir)) == expected
    saved = spark.read.parquet(f"{out_dir}/run=*/register")
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, new.collect()))
    again = _changes(run_register_update(spark, saved, new, out_dir))
    assert again == {i: ("same", []) for i in (1, 2, 3, 5)}


def test_the_smallest_line_of_a_tree_counts(spark):
    rows = [(1, "b", 1.0), (1, "a", None), (1, "a", None), (None, "c", 2.0)]
    trees = spark.createDataFrame(rows, "object_id bigint, line string, height double")
    assert [tuple(r) for r in current_records(trees).collect()] == [(1, None)]
