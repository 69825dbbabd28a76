"""Parsing of raw lines: edges, trees, stations, files and saved stages."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import stations as station_ops
from tessera.sources import corpus, edges, lines, results, stations, trees


def test_edge_lines(spark):
    # Made-up edge lines, deliberately malformed in several ways.
    raw = [
        "# comment", "1\t2", "1\t2", "012\t12", "3\t4\textra", "5", "6 7", "8\t9 ", "", "\t4", "4\t", "10\t10",
    ]
    df = spark.createDataFrame([("e", x) for x in raw], "path string, line string")
    got = sorted((r.src, r.dst) for r in edges.parse_edges(df).collect())
    assert got == sorted([("1", "2"), ("1", "2"), ("012", "12"), ("3", "4"), ("8", "9 "), ("10", "10")])
    reasons = [r.reason for r in edges.validate_edges(df).collect()]
    assert reasons == [None, None, None, "extra_fields", "no_tab", "no_tab", None, "empty", "empty_field", "empty_field", None]


def test_tree_records_and_checks(spark):
    # Made-up inventory lines with deliberately bad fields.
    good = "(1, 2);7;Platanus;sp;Fam;1860;12.5;80;rue a;Platane;;1001;Site"
    raw = [
        "GEOPOINT;ARRONDISSEMENT;GENRE;ESPECE;FAMILLE;ANNEE PLANTATION;HAUTEUR;CIRCONFERENCE;ADRESSE;NOM COMMUN;VARIETE;OBJECTID;NOM_EV",
        good,
        "(1, 2);7e;;sp;Fam;;12,5;;;x;;1002;Site",
        "(1, 2);3;Acer;sp;Fam;1900; -4 ;;;x;;;Site",
        "(1, 2);3;Acer;sp;Fam;1900;NaN",
        " (1, 2);3;Acer",
    ]
    df = spark.createDataFrame([("t", x) for x in raw], "path string, line string")
    recs = trees.parse_trees(df).collect()
    assert len(recs) == 4
    assert (recs[0].district, recs[0].genus, recs[0].year, recs[0].height, recs[0].object_id) == (7, "Platanus", 1860, 12.5, 1001)
    assert (recs[1].district, recs[1].genus, recs[1].year, recs[1].height) == (None, None, None, None)
    assert recs[2].height == -4.0 and recs[2].object_id is None
    assert recs[3].height is None and recs[3].site is None
    problems = [r.problems for r in trees.validate_trees(df).collect()]
    assert problems == [[], ["district", "height"], ["object_id"], ["height", "object_id", "short"]]


def _station(usaf, name, country, elev):
    line = f"{usaf:<6} 99999 {name:<29} {country:<2}      XXXX  +00.000 +000.000 {elev:>7} 20000101 20201231"
    return line


def test_station_fields(spark):
    # Made-up station records, some deliberately short or unreadable.
    pre = [(i + 1, f"preamble {i}") for i in range(22)]
    recs = [
        (23, _station("000042", "NORTH RIDGE", "FR", "+0012.5")),
        (24, _station("999999", "ÉCOLE", "", "-0999.9")),
        (25, "123456 99999 SHORT"),
        (26, _station("12a456", "", "US", "+12,5")),
    ]
    df = spark.createDataFrame([("s", n, x) for n, x in pre + recs], "path string, line_no long, line string")
    got = stations.parse_stations(df).orderBy("line_no").collect()
    assert [(r.usaf, r.name, r.country, r.elevation) for r in got] == [
        ("000042", "NORTH RIDGE", "FR", 12.5),
        ("999999", "ÉCOLE", None, -999.9),
        ("123456", None, None, None),
        ("12a456", None, "US", None),
    ]
    checks = [r.problems for r in stations.validate_stations(df).orderBy("line_no").collect()]
    assert checks == [[], [], ["short"], ["elevation", "usaf"]]


def test_numbered_lines_across_splits(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.txt").write_text("".join(f"line {i}\n" for i in range(1, 3001)))
    (folder / "b.txt").write_text("one\ntwo\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = lines.read_numbered_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.path), []).append((r.line_no, r.line))
    assert sorted(by_file["a.txt"]) == [(i, f"line {i}") for i in range(1, 3001)]
    assert sorted(by_file["b.txt"]) == [(1, "one"), (2, "two")]


def test_corpus_files_keep_odd_names(spark, tmp_path):
    folder = tmp_path / "corpus"
    folder.mkdir()
    (folder / "a b+c%d.txt").write_text("Hello there\n")
    (folder / "!été").write_text("x\n")
    (folder / "_hidden").write_text("nope\n")
    got = sorted((r.doc_id, r.text) for r in corpus.corpus_scan_files(spark, str(folder)).collect())
    assert got == [("!été", "x"), ("a b+c%d.txt", "Hello there")]


def test_results_round_trip_and_replace(spark, tmp_path):
    path = str(tmp_path / "stage")
    df = spark.createDataFrame(
        [("d 1:x", "t", 3, 0.1 + 0.2, [1, 2]), ("d2", "u", None, 1e-5, [])],
        "doc_id string, term string, n bigint, tf double, ds array<int>",
    )
    results.write_results(df, path)
    results.write_results(df, path)
    back = results.read_results(spark, path, "doc_id string, term string, n bigint, tf double, ds array<int>")
    assert sorted(back.collect()) == sorted(df.collect())
    assert results.is_complete(spark, path)
    other = spark.createDataFrame([("a", "b", 1)], "doc_id string, term string, n bigint")
    results.write_results(other, path)
    assert [tuple(r) for r in results.read_results(spark, path, "doc_id string, term string, n bigint").collect()] == [("a", "b", 1)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part-0").write_text("x\ty\tnot-a-number\n")
    assert results.read_results(spark, str(bad), "doc_id string, term string, n bigint").first().n is None


def test_folders_union_keeps_every_line(spark, tmp_path):
    a, b = tmp_path / "a", tmp_path / "b"
    a.mkdir()
    b.mkdir()
    (a / "part-0").write_text("1\t1.0\n1\t1.0\n")
    (b / "part-0").write_text("2\tx,y\tz\n")
    got = results.read_result_folders(spark, [str(a), str(b)]).collect()
    assert sorted((r.source.endswith("/a"), r.key, r.value) for r in got) == [
        (False, "2", "x,y\tz"), (True, "1", "1.0"), (True, "1", "1.0"),
    ]


def test_prefix_filter_splits_input(spark):
    df = spark.createDataFrame([("t", "(a"), ("t", " (b"), ("t", "HEADER")], "path string, line string")
    kept, dropped = lines.filter_prefix(df, "("), lines.filter_prefix(df, "(", keep=False)
    assert kept.count() == 1 and dropped.count() == 2


def test_foreign_folders_are_never_replaced(spark, tmp_path):
    existing = tmp_path / "kept"
    existing.mkdir()
    (existing / "part-0").write_text("old\n")
    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(Exception):
        results.write_results(df, str(existing))
    assert (existing / "part-0").read_text() == "old\n"


def test_stage_attempts_keep_earlier_output(spark, tmp_path):
    stage = str(tmp_path / "stage")
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    assert results.complete_attempt(spark, stage) is None
    first = results.write_stage(df, stage)
    second = results.write_stage(df, stage)
    assert first != second and os.path.isdir(first.removeprefix("file:"))
    assert results.complete_attempt(spark, stage).endswith(second.rsplit("/", 1)[-1])


def test_delimited_fields_by_position(spark):
    # Made-up lines with deliberately bad numbers.
    df = spark.createDataFrame([("f", "a|1| 2.5 |x"), ("f", "b||NaN"), ("f", "#skip")], "path string, line string")
    got = trees.parse_delimited(df, [("k", 0, "string"), ("i", 1, "int"), ("d", 2, "double"), ("t", 3, "string")], sep="|").collect()
    assert [tuple(r) for r in got] == [("a", 1, 2.5, "x"), ("b", None, None, None), ("#skip", None, None, None)]


def test_station_spans(spark):
    # Made-up records: a valid span, an impossible date, an end before the begin, a short line.
    base = "000042 99999 NAME                          FR      XXXX  +00.000 +000.000 +0012.5"
    rows = [(1, base + " 20000101 20000301"), (2, base + " 20260230 20270101"), (3, base + " 20100101 20000101"), (4, "000042 99999 SHORT")]
    df = spark.createDataFrame([("s", n, x) for n, x in rows], "path string, line_no long, line string")
    got = [(r.line_no, r.active_days, r.dates_ok, r.begin_date is None) for r in station_ops.active_spans(df).orderBy("line_no").collect()]
    assert got == [(1, 60, True, False), (2, None, False, True), (3, -3653, False, False), (4, None, False, True)]
