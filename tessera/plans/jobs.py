"""Whole jobs that save every stage as tab-separated part files.

Each stage is written to its own folder and read back before the next stage
uses it. That cuts lineage, survives executor loss, and lets a stopped run
resume from the last complete stage. A stage folder holds attempts
(``attempt=<number>``); an attempt is complete once its ``_SUCCESS`` marker is
written, and readers take the newest complete one.

A ``run_``, ``merge_`` or ``update_`` job starts a new run folder (``run=<number>``) inside the
output folder, so its result takes the place of all earlier ones, whoever wrote
them. ``finish_tfidf`` and ``continue_pagerank`` work inside one run folder, which
``last_run`` finds. Nothing is ever deleted.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, text
from tessera.operators import trees as tree_ops
from tessera.operators.order import order_by_key, with_position
from tessera.plans.corpus import SCORES_SQL, TERM_COUNTS_SQL
from tessera.plans.storage import scratch_path
from tessera.plans.tables import table
from tessera.plans.trees import DISTRICTS_PER_YEAR_SQL, TREES_SQL
from tessera.sources.corpus import corpus_scan_files, corpus_size, documents
from tessera.sources.edges import parse_edges
from tessera.sources.results import complete_attempt, new_folder, newest_folder, read_results, write_results, write_stage
from tessera.sources.trees import parse_trees

COUNTS_SCHEMA = "doc_id string, term string, n bigint"
TF_SCHEMA = "doc_id string, term string, n bigint, tf double"
IDF_SCHEMA = "term string, df bigint, idf double"
SCORES_SCHEMA = "doc_id string, term string, n bigint, tf double, idf double, tfidf double"
SORTED_SCHEMA = SCORES_SCHEMA + ", position bigint"
RANKS_SCHEMA = "node string, rank double"
EDGE_COUNTS_SCHEMA = "src string, dst string, m bigint"
# Rounds between re-reads of a saved PageRank round.
REREAD_EVERY = 3


def _stage(spark: SparkSession, df: DataFrame, stage_dir: str, schema: str) -> DataFrame:
    """Write ``df`` as a new attempt of ``stage_dir`` and read it back."""
    return read_results(spark, write_stage(df, stage_dir), schema)


def _done(spark: SparkSession, stage_dir: str) -> bool:
    return complete_attempt(spark, stage_dir) is not None


def read_stage(spark: SparkSession, stage_dir: str, schema: str) -> DataFrame:
    """The rows of a complete attempt of ``stage_dir``."""
    path = complete_attempt(spark, stage_dir)
    if path is None:
        raise FileNotFoundError(f"no complete attempt under {stage_dir}")
    return read_results(spark, path, schema)


def last_run(spark: SparkSession, out_dir: str) -> str:
    """The newest run folder of ``out_dir``; ``out_dir`` itself if stages were saved there directly."""
    return newest_folder(spark, out_dir, "run") or out_dir


# ---------------------------------------------------------------- TF-IDF


def save_corpus_counts(spark: SparkSession, lines: DataFrame, listing: DataFrame, out_dir: str) -> DataFrame:
    """First stage: the document list (``docs``) and term counts (``counts``)."""
    _stage(spark, documents(listing).select("doc_id"), f"{out_dir}/docs", "doc_id string")
    return _stage(spark, text.corpus_term_counts(lines, listing), f"{out_dir}/counts", COUNTS_SCHEMA)


def finish_tfidf(spark: SparkSession, out_dir: str, n_docs: Column | int | None = None) -> DataFrame:
    """Complete the TF-IDF stages after ``counts``, skipping finished ones.

    Stages: ``tf``, ``idf``, ``scores`` (unsorted) and ``sorted`` (descending
    by score, then term, then document, with ``position``). N is the number of
    rows of the saved ``docs`` stage unless given.
    """
    if _done(spark, f"{out_dir}/sorted"):
        return read_stage(spark, f"{out_dir}/sorted", SORTED_SCHEMA)
    if not _done(spark, f"{out_dir}/scores"):
        if n_docs is None:
            n_docs = read_stage(spark, f"{out_dir}/docs", "doc_id string").agg(F.count("*")).scalar()
        counts = read_stage(spark, f"{out_dir}/counts", COUNTS_SCHEMA)
        if _done(spark, f"{out_dir}/tf"):
            tf = read_stage(spark, f"{out_dir}/tf", TF_SCHEMA)
        else:
            tf = _stage(spark, text.term_frequency(counts), f"{out_dir}/tf", TF_SCHEMA)
        if _done(spark, f"{out_dir}/idf"):
            idf = read_stage(spark, f"{out_dir}/idf", IDF_SCHEMA)
        else:
            df = text.doc_frequency(counts)
            idf_rows = df.select("term", "df", F.log10(_n(n_docs).cast("double") / F.col("df")).alias("idf"))
            idf = _stage(spark, idf_rows, f"{out_dir}/idf", IDF_SCHEMA)
        write_stage(text.score_terms(tf, idf.select("term", "idf")), f"{out_dir}/scores")
    scores = read_stage(spark, f"{out_dir}/scores", SCORES_SCHEMA)
    return _stage(spark, with_position(scores, text.score_order()), f"{out_dir}/sorted", SORTED_SCHEMA)


def _n(n_docs):
    return n_docs if isinstance(n_docs, Column) else F.lit(n_docs)


def run_tfidf_job(spark: SparkSession, lines: DataFrame, listing: DataFrame, out_dir: str) -> DataFrame:
    """Corpus to sorted scores, saving every stage under ``out_dir``."""
    run_dir = new_folder(spark, out_dir, "run")
    save_corpus_counts(spark, lines, listing, run_dir)
    return finish_tfidf(spark, run_dir, corpus_size(listing).scalar())


def run_tfidf_folder_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The scores of the text files in ``folder``, which alone says which documents there are.

    Every file whose name doesn't start with '.' or '_' is a document, also an empty one; subfolders are not.
    """
    lines = corpus_scan_files(spark, folder)
    names = [name for path in lines.inputFiles() if (name := unquote(path.rsplit("/", 1)[-1]))]
    run_dir = new_folder(spark, out_dir, "run")
    _stage(spark, spark.createDataFrame([(n,) for n in names], "doc_id string"), f"{run_dir}/docs", "doc_id string")
    _stage(spark, text.term_counts(lines), f"{run_dir}/counts", COUNTS_SCHEMA)
    return finish_tfidf(spark, run_dir, len(names))


def merge_counts(spark: SparkSession, saved_dir: str, batch_docs: DataFrame, batch_counts: DataFrame, out_dir: str) -> DataFrame:
    """Upsert a batch of documents into saved counts and rescore into ``out_dir``.

    A document of the batch replaces its saved counts entirely; N counts each
    document id once. Running the same merge again gives the same rows.
    """
    saved_dir = last_run(spark, saved_dir)
    run_dir = new_folder(spark, out_dir, "run")
    saved_docs = read_stage(spark, f"{saved_dir}/docs", "doc_id string")
    saved_counts = read_stage(spark, f"{saved_dir}/counts", COUNTS_SCHEMA)
    new_ids = batch_docs.select("doc_id").distinct()
    docs = saved_docs.unionByName(new_ids).distinct()
    counts = saved_counts.join(new_ids, "doc_id", "left_anti").unionByName(batch_counts.select("doc_id", "term", "n"))
    _stage(spark, docs, f"{run_dir}/docs", "doc_id string")
    _stage(spark, counts, f"{run_dir}/counts", COUNTS_SCHEMA)
    return finish_tfidf(spark, run_dir)


# ---------------------------------------------------------------- PageRank


def _round_dir(out_dir: str, k: int) -> str:
    return f"{out_dir}/ranks/round-{k}"


def last_complete_round(spark: SparkSession, out_dir: str, iterations: int) -> int:
    """The highest k such that rounds 0..k are all saved completely (-1 if none)."""
    k = -1
    while k < iterations and _done(spark, _round_dir(out_dir, k + 1)):
        k += 1
    return k


def continue_pagerank(
    spark: SparkSession, mult: DataFrame, out_dir: str, iterations: int = 30, damping: float = 0.85
) -> DataFrame:
    """Run the rounds missing under ``out_dir`` and save the final ranks sorted.

    ``mult`` holds the distinct edges with multiplicity. Round 0 is written if
    absent; later rounds start from the last completely saved one, so a
    partially written round is redone.
    """
    start = last_complete_round(spark, out_dir, iterations)
    if start < 0:
        r0 = mult.select(F.col("src").alias("node")).distinct().select("node", F.lit(1.0).alias("rank"))
        write_stage(r0, _round_dir(out_dir, 0))
        start = 0
    ranks = read_stage(spark, _round_dir(out_dir, start), RANKS_SCHEMA)
    if start < iterations:
        prepared = graph.prepare_counted_links(mult)
        cached: list[DataFrame] = []

        def store(k, df):
            # Every round is written. Most rounds continue from a cached copy,
            # which keeps the node partitioning for the next join; every
            # REREAD_EVERY rounds the written files are read back instead, which
            # bounds the lineage a lost cache block is rebuilt from.
            if k % REREAD_EVERY == 0 or k == iterations:
                out = _stage(spark, df, _round_dir(out_dir, k), RANKS_SCHEMA)
                out.count()
                for c in cached:
                    c.unpersist()
                cached.clear()
                return out
            kept = graph.cache_ranks(df)
            write_stage(kept, _round_dir(out_dir, k))
            cached.append(kept)
            return kept

        _, ranks, _ = graph.run_pagerank(prepared, ranks, iterations, damping, start=start, store=store)
        prepared.release()
    return _stage(spark, graph.rank_nodes(ranks), f"{out_dir}/sorted", RANKS_SCHEMA + ", position bigint")


def run_pagerank_job(spark: SparkSession, edges: DataFrame, out_dir: str, iterations: int = 30, damping: float = 0.85) -> DataFrame:
    """Edges to sorted ranks, saving adjacency lists and every round under ``out_dir``."""
    run_dir = new_folder(spark, out_dir, "run")
    write_stage(graph.adjacency(edges).select("node", "targets"), f"{run_dir}/links")
    mult = _stage(spark, graph.edge_multiplicity(edges), f"{run_dir}/edge_counts", EDGE_COUNTS_SCHEMA)
    return continue_pagerank(spark, mult, run_dir, iterations, damping)


def update_pagerank(
    spark: SparkSession, saved_dir: str, new_edges: DataFrame, out_dir: str, iterations: int = 30, damping: float = 0.85
) -> DataFrame:
    """Add new edges to the saved ones (repeats add up) and rank the whole graph again, in a new run of ``out_dir``.

    ``out_dir`` may be ``saved_dir``; the next update then starts from this one's edges.
    """
    saved = read_stage(spark, f"{last_run(spark, saved_dir)}/edge_counts", EDGE_COUNTS_SCHEMA)
    merged = saved.unionByName(graph.edge_multiplicity(new_edges)).groupBy("src", "dst").agg(F.sum("m").alias("m"))
    run_dir = new_folder(spark, out_dir, "run")
    return continue_pagerank(spark, _stage(spark, merged, f"{run_dir}/edge_counts", EDGE_COUNTS_SCHEMA), run_dir, iterations, damping)


# ---------------------------------------------------------------- tree reports


def run_genus_count_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Trees per genus in genus order: writes and returns ``genus, n, position``."""
    report = order_by_key(tree_ops.count_by(parse_trees(lines, ["genus"]), "genus"), "genus")
    return _stage(spark, report, out_dir, "genus string, n bigint, position bigint")


def run_register_update(spark: SparkSession, register: DataFrame, inventory: DataFrame, out_dir: str) -> DataFrame:
    """Replace ``register`` by ``inventory``: returns ``object_id, change, fields`` for the trees of both.

    Both have the same columns and one row per ``object_id`` (see ``current_records``). The new register and the
    changes are written as Parquet, which keeps types exact, to ``register`` and ``changes`` in a new run of ``out_dir``.
    """
    run_dir = new_folder(spark, out_dir, "run")
    inventory.write.parquet(f"{run_dir}/register")
    updated = spark.read.schema(inventory.schema).parquet(f"{run_dir}/register")
    changes = tree_ops.register_changes(register, updated)
    changes.write.parquet(f"{run_dir}/changes")
    return spark.read.schema(changes.schema).parquet(f"{run_dir}/changes")


def run_genus_max_height_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Greatest height per genus, floored at 0: ``genus, highest, position``."""
    highest = tree_ops.highest_by(parse_trees(lines, ["genus", "height"]), "genus", "height", 0.0)
    return _stage(spark, order_by_key(highest, "genus"), out_dir, "genus string, highest double, position bigint")


def run_year_districts_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Districts per planting year, comma-joined in the file: ``year, districts, position``."""
    lists = tree_ops.list_by(parse_trees(lines, ["year", "district"]), "year", "district", "districts")
    report = order_by_key(lists.select("year", "districts"), "year")
    return _stage(spark, report, out_dir, "year int, districts array<int>, position bigint")


# ---------------------------------------------------------------- bound to a folder of tables


def tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term, n, tf, idf, tfidf, position``, saving every stage."""
    lines, listing = table(spark, tables_dir, "corpus_lines"), table(spark, tables_dir, "corpus_listing")
    return run_tfidf_job(spark, lines, listing, scratch_path(spark, "tfidf-job"))


def pagerank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, rank, position`` after 30 rounds, saving links and every round."""
    edges = parse_edges(table(spark, tables_dir, "edge_lines"))
    return run_pagerank_job(spark, edges, scratch_path(spark, "pagerank-job"))


def genus_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genus, n, position``, written as a tab-separated report."""
    return run_genus_count_job(spark, table(spark, tables_dir, "tree_lines"), scratch_path(spark, "genus-count"))


def genus_max_height_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``genus, highest, position``, written as a tab-separated report."""
    return run_genus_max_height_job(spark, table(spark, tables_dir, "tree_lines"), scratch_path(spark, "genus-height"))


def year_districts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``year, districts, position``, written as a tab-separated report."""
    return run_year_districts_job(spark, table(spark, tables_dir, "tree_lines"), scratch_path(spark, "year-districts"))


def result_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts written as tab-separated part files; returns the written ``line``s."""
    lines, listing = table(spark, tables_dir, "corpus_lines"), table(spark, tables_dir, "corpus_listing")
    out = write_results(text.corpus_term_counts(lines, listing), scratch_path(spark, "term-counts"))
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


# DuckDB statements stating the same results.

TFIDF_JOB_SQL = f"""
SELECT *, row_number() OVER (ORDER BY tfidf DESC, term, doc_id) AS position FROM ({SCORES_SQL})
"""
GENUS_COUNT_JOB_SQL = f"""
SELECT genus, count(*) AS n, row_number() OVER (ORDER BY genus ASC NULLS FIRST) AS position
FROM ({TREES_SQL}) GROUP BY genus
"""
GENUS_MAX_HEIGHT_JOB_SQL = f"""
SELECT genus, greatest(coalesce(max(height), 0.0), 0.0) AS highest,
       row_number() OVER (ORDER BY genus ASC NULLS FIRST) AS position
FROM ({TREES_SQL}) GROUP BY genus
"""
YEAR_DISTRICTS_JOB_SQL = f"""
SELECT year, districts, row_number() OVER (ORDER BY year ASC NULLS FIRST) AS position
FROM ({DISTRICTS_PER_YEAR_SQL})
"""
RESULT_SINK_SQL = f"SELECT doc_id || chr(9) || term || chr(9) || CAST(n AS VARCHAR) AS line FROM ({TERM_COUNTS_SQL})"
