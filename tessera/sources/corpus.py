"""A corpus directory: its listing and the lines of its documents.

A document is a listed ``file`` entry whose base name does not start with '.'
or '_'; its id is that base name, kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import base_name, is_hidden_name


def documents(listing: DataFrame) -> DataFrame:
    """Documents of a directory listing (``path, kind, ...``): ``doc_id, path``."""
    name = base_name("path")
    return listing.filter((F.col("kind") == "file") & ~is_hidden_name(name)).select(
        name.alias("doc_id"), "path"
    )


def corpus_size(listing: DataFrame) -> DataFrame:
    """One row, ``n_docs``: the number of documents, empty ones included."""
    return documents(listing).agg(F.count("*").alias("n_docs"))


def corpus_scan(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines of the documents: ``doc_id, text``, one row per line, repeats kept.

    The cheap name test runs first, at the scan; the semi join then keeps only
    paths listed as documents. Spark broadcasts the listing when it is small and
    splits the lines of a very large file when it is not.
    """
    name = base_name("path")
    candidates = lines.filter(~is_hidden_name(name))
    paths = documents(listing).select("path")
    kept = candidates.join(paths, "path", "left_semi")
    return kept.select(base_name("path").alias("doc_id"), F.col("line").alias("text"))


# Local files are looked up beside a checksum file by default, which fails on names with ':'.
LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def corpus_scan_files(spark, path: str) -> DataFrame:
    """Read a corpus directory from files: ``doc_id, text``.

    File names come back percent-encoded from Spark's file metadata, so the
    base name is decoded (a literal '+' is protected from form decoding).
    """
    raw = spark.read.options(**LOCAL_FILES).text(path).select(
        F.col("_metadata.file_name").alias("name"), F.col("value").alias("text")
    )
    decoded = F.url_decode(F.regexp_replace("name", r"\+", "%2B"))
    return raw.select(decoded.alias("doc_id"), "text")


# DuckDB statements stating the same results over the stored tables.
DOCUMENTS_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS doc_id, path
FROM corpus_listing
WHERE kind = 'file' AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[._]')
"""
CORPUS_SIZE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS n_docs FROM ({DOCUMENTS_SQL})"
CORPUS_SCAN_SQL = f"""
SELECT d.doc_id, l.line AS text
FROM corpus_lines l JOIN ({DOCUMENTS_SQL}) d ON l.path = d.path
"""
