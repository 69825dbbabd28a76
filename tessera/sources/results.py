"""Saved stages: tab-separated part files in a folder.

Stages are written as plain text lines (no header, no quoting, no markers) so
that a later run, or another tool, can start from them. NULL is written as an
empty field and arrays as comma-joined text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.ArrayType):
        c = F.array_join(c.cast("array<string>"), ",")
    else:
        c = c.cast("string")
    return F.coalesce(c, F.lit(""))


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: the fields joined with tabs."""
    return df.select(F.concat_ws("\t", *[_as_text(f) for f in df.schema.fields]).alias("line"))


# Folders this process has written; only these may be replaced.
_WRITTEN: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_results(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write ``df`` as tab-separated part files at ``path``.

    A folder written earlier by this process is replaced; any other existing
    folder is left untouched and the write fails, so no data the job did not
    make is ever removed. Row order is kept: a sorted DataFrame is written as
    range-ordered part files. ``partition_by`` names a column whose values
    become ``<column>=<value>`` subfolders (the column is not in the lines).
    """
    key = path.rstrip("/")
    mode = "overwrite" if key in _WRITTEN else "errorifexists"
    if partition_by is None:
        tsv_lines(df).write.mode(mode).text(path)
    else:
        fields = [f for f in df.schema.fields if f.name != partition_by]
        lines = df.select(F.concat_ws("\t", *[_as_text(f) for f in fields]).alias("line"), partition_by)
        lines.write.mode(mode).partitionBy(partition_by).text(path)
    _WRITTEN.add(key)
    return path


def write_stage(df: DataFrame, stage_dir: str) -> str:
    """Write ``df`` as a new attempt of a stage: ``<stage_dir>/attempt=<number>-<id>``.

    It takes the place of earlier attempts for every reader; their files stay.
    """
    return write_results(df, new_folder(df.sparkSession, stage_dir, "attempt"))


def new_folder(spark: SparkSession, parent: str, kind: str) -> str:
    """A path ``<parent>/<kind>=<number>-<id>`` that sorts after all others of its kind."""
    found = _named(spark, parent, f"{kind}=*")
    last = int(found[-1].rsplit("=", 1)[1].split("-")[0]) if found else 0
    return f"{parent.rstrip('/')}/{kind}={last + 1:08d}-{uuid.uuid4().hex[:12]}"


def newest_folder(spark: SparkSession, parent: str, kind: str) -> str | None:
    """The path that ``new_folder`` gave last of those that exist."""
    return next(reversed(_named(spark, parent, f"{kind}=*")), None)


def _named(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    path, fs = _fs(spark, f"{parent.rstrip('/')}/{pattern}")
    return sorted(str(status.getPath().toString()) for status in fs.globStatus(path) or [])


def complete_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The newest finished attempt of a stage (one with its ``_SUCCESS`` marker), or None."""
    found = _named(spark, stage_dir, "attempt=*/_SUCCESS")
    return found[-1].rsplit("/", 1)[0] if found else None


def read_results(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str,
    where: str | None = None,
    keep_empty: tuple[str, ...] = (),
) -> DataFrame:
    """Read saved part files back into typed columns.

    Each line is split at tabs; field i becomes column i of ``schema``, cast
    with ``try_cast`` so a malformed value is NULL. Hidden files such as
    ``_SUCCESS`` are skipped. The last column takes the rest of the line when
    there are more fields than columns. An empty field reads as NULL (an empty
    array for array columns), mirroring how ``write_results`` writes them,
    except for the text columns named in ``keep_empty``. ``where`` filters on
    partition columns before parsing.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    paths = [path] if isinstance(path, str) else list(path)
    n = len(schema.fields)
    parts = F.split(F.col("value"), "\t", n)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(field.dataType, T.ArrayType):
            value = F.when(raw == "", F.array().cast(field.dataType)).otherwise(
                F.split(raw, ",").try_cast(field.dataType)
            )
        elif isinstance(field.dataType, T.StringType):
            value = raw if field.name in keep_empty else F.nullif(raw, F.lit(""))
        else:
            value = raw.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    raw = spark.read.text(paths, lineSep="\n")  # a carriage return is part of its value
    if where is not None:
        raw = raw.filter(where)
    return raw.select(*cols)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its ``_SUCCESS`` marker exists)."""
    marker, fs = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def read_result_folders(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several saved folders as one table: ``source, key, value``.

    One row per line of every folder, nothing deduplicated; ``source`` is the
    folder as given, ``key`` the first field and ``value`` the rest of the line
    after the first tab.
    """
    frames = []
    for p in paths:
        parts = F.split(F.col("value"), "\t", 2)
        frames.append(
            spark.read.text(p, lineSep="\n").select(
                F.lit(p).alias("source"), F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
