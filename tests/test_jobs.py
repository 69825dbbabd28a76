"""Staged jobs on small hand-made inputs: written outputs, resume and merges."""

import math

from tessera.operators import graph
from tessera.plans import jobs, quarantine
from tessera.sources import edges as edge_source
from tessera.sources.results import complete_attempt, read_results, write_stage


def test_edge_validation_writes_quarantine_and_edges(spark, out_dir):
    # Made-up edge lines, deliberately malformed.
    raw = ["# c", "1\t2", "1\t2\tx", "3", "", "a\t", "5\t6"]
    lines = spark.createDataFrame([("e", x) for x in raw], "path string, line string")
    checked = quarantine.run_edge_validation_job(spark, lines, out_dir)
    assert sorted((r.line, r.reason or "") for r in checked.collect()) == sorted(
        [("1\t2", ""), ("1\t2\tx", "extra_fields"), ("3", "no_tab"), ("", "empty"), ("a\t", "empty_field"), ("5\t6", "")]
    )
    flagged = read_results(spark, f"{out_dir}/checked", "path string, reason string, line string", where="status = 'flagged'", keep_empty=("line",))
    assert sorted(r.reason for r in flagged.collect()) == ["empty", "empty_field", "extra_fields", "no_tab"]
    written = read_results(spark, f"{out_dir}/edges", "src string, dst string")
    assert sorted(tuple(r) for r in written.collect()) == sorted(tuple(r) for r in edge_source.parse_edges(lines).collect())


def test_tree_validation_writes_clean_records(spark, out_dir):
    # Made-up inventory lines, one with a deliberately bad district.
    good = "(1, 2);7;Acer;sp;Fam;1900;3.5;10;rue;x;;11;Site"
    raw = ["GEOPOINT;X", good, good, "(1, 2);7e;Acer;sp;Fam;1900;3.5;10;rue;x;;12;Site", "(3, 4);1;Acer"]
    lines = spark.createDataFrame([("t", x) for x in raw], "path string, line string")
    checked = quarantine.run_tree_validation_job(spark, lines, out_dir)
    assert sorted(r.problems for r in checked.collect()) == sorted([[], [], ["district"], ["object_id", "short"]])
    records = spark.read.text(f"{out_dir}/records").collect()
    assert len(records) == 2 and all(r.value.startswith("(1, 2)\t7\tAcer") for r in records)


def test_pagerank_resume_ignores_partial_round(spark, out_dir):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]
    e = spark.createDataFrame(pairs, "src string, dst string")
    mult = graph.edge_multiplicity(e)
    straight = {r.node: r.rank for r in jobs.continue_pagerank(spark, mult, f"{out_dir}/straight", 12).collect()}
    stopped = f"{out_dir}/stopped"
    jobs.continue_pagerank(spark, mult, stopped, 4)
    assert jobs.last_complete_round(spark, stopped, 12) == 4
    resumed = {r.node: r.rank for r in jobs.continue_pagerank(spark, mult, stopped, 12).collect()}
    assert resumed.keys() == straight.keys()
    for node, rank in straight.items():
        assert abs(resumed[node] - rank) < 1e-12
    assert complete_attempt(spark, f"{stopped}/ranks/round-12") is not None


def test_merge_replaces_resent_documents(spark, out_dir):
    listing = spark.createDataFrame([("c/a", "file"), ("c/b", "file")], "path string, kind string")
    lines = spark.createDataFrame([("c/a", "x y"), ("c/b", "y z")], "path string, line string")
    jobs.save_corpus_counts(spark, lines, listing, f"{out_dir}/saved")
    batch_docs = spark.createDataFrame([("b",), ("c",)], "doc_id string")
    batch_counts = spark.createDataFrame([("b", "y", 4), ("c", "w", 1)], "doc_id string, term string, n bigint")
    merged = jobs.merge_counts(spark, f"{out_dir}/saved", batch_docs, batch_counts, f"{out_dir}/m1")
    again = jobs.merge_counts(spark, f"{out_dir}/m1", batch_docs, batch_counts, f"{out_dir}/m2")
    rows = {(r.doc_id, r.term): r.n for r in merged.collect()}
    assert rows == {("a", "x"): 1, ("a", "y"): 1, ("b", "y"): 4, ("c", "w"): 1}
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
    idf = {r.term: r.idf for r in merged.select("term", "idf").distinct().collect()}
    assert abs(idf["x"] - math.log10(3 / 1)) < 1e-12


def test_second_run_takes_the_place_of_the_first(spark, out_dir):
    listing = spark.createDataFrame([("c/a", "file")], "path string, kind string")
    for word in ("old", "new"):
        lines = spark.createDataFrame([("c/a", word)], "path string, line string")
        assert [r.term for r in jobs.run_tfidf_job(spark, lines, listing, f"{out_dir}/text").collect()] == [word]
        edges = spark.createDataFrame([(word, word)], "src string, dst string")
        assert [r.node for r in jobs.run_pagerank_job(spark, edges, f"{out_dir}/graph", 2).collect()] == [word]
        trees = spark.createDataFrame([("t", f"(1, 2);7;{word};sp")], "path string, line string")
        assert [r.genus for r in jobs.run_genus_count_job(spark, trees, f"{out_dir}/trees").collect()] == [word]
    assert [r.term for r in jobs.finish_tfidf(spark, jobs.last_run(spark, f"{out_dir}/text")).collect()] == ["new"]


def test_folder_job_counts_every_file(spark, tmp_path):
    folder = tmp_path / "texts"
    (folder / "sub").mkdir(parents=True)
    for name, content in {"a b+c%d.txt": "Hello hello there", "été: 1!": "hello", "empty": "", "_hidden": "hello"}.items():
        (folder / name).write_text(content)
    got = {(r.doc_id, r.term): (r.n, r.idf) for r in jobs.run_tfidf_folder_job(spark, str(folder), str(tmp_path / "out")).collect()}
    assert got.keys() == {("a b+c%d.txt", "hello"), ("a b+c%d.txt", "there"), ("été: 1!", "hello")}
    assert got["a b+c%d.txt", "hello"][0] == 2 and abs(got["été: 1!", "hello"][1] - math.log10(3 / 2)) < 1e-12


def test_carriage_returns_survive(spark, out_dir):
    df = spark.createDataFrame([("a\rb", "c\r")], "x string, y string")
    assert read_results(spark, write_stage(df, out_dir), "x string, y string").collect() == df.collect()


def test_station_quarantine_holds_the_records(spark, out_dir):
    # Made-up records, one deliberately short.
    rows = [("s", 23, "12a456 99999 SHORT"), ("s", 24, "000042 99999 " + "NAME".ljust(29) + " FR" + " " * 28 + "+0012.5 20000101 20201231")]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    checked = quarantine.run_station_validation_job(spark, lines, out_dir)
    assert checked.columns == ["path", "line_no", "problems"] and checked.count() == 2
    flagged = read_results(spark, f"{out_dir}/checked", "path string, line_no bigint, problems array<string>, line string", where="status = 'flagged'")
    assert [(r.line_no, r.line) for r in flagged.collect()] == [(23, rows[0][2])]


def test_every_update_ranks_the_whole_graph(spark, out_dir):
    def ranks(df):
        return {r.node: round(r.rank, 12) for r in df.collect()}

    batches = [[("a", "b"), ("b", "a")], [("b", "c"), ("c", "b")], [("c", "d"), ("d", "a"), ("a", "b")]]
    jobs.run_pagerank_job(spark, spark.createDataFrame(batches[0], "src string, dst string"), out_dir, 4)
    for n in (2, 3):  # both updates into the same folder
        new = spark.createDataFrame(batches[n - 1], "src string, dst string")
        found = jobs.update_pagerank(spark, out_dir, new, out_dir, 4)
        whole = spark.createDataFrame(sum(batches[:n], []), "src string, dst string")
        assert ranks(found) == ranks(graph.pagerank(whole, 4))


def test_each_saved_round_can_be_read(spark, out_dir):
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    found = {(r.iteration, r.node): r.rank for r in graph.pagerank_history(e, 4, out_dir=f"{out_dir}/rounds").collect()}
    for k in range(5):
        saved = {(k, r.node): r.rank for r in spark.read.parquet(f"{out_dir}/rounds/iteration={k}").collect()}
        assert saved == {key: rank for key, rank in found.items() if key[0] == k}
