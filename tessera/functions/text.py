"""Text expressions: tokens and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of ASCII letters; everything else separates tokens.
TOKEN_PATTERN = "[A-Za-z]+"


def ascii_terms(text: Column | str) -> Column:
    """Array of the lower-cased ASCII letter runs of ``text``.

    Extraction happens before lower-casing: lower-casing first would turn
    non-ASCII letters such as the Kelvin sign into ASCII ones.
    """
    runs = F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(TOKEN_PATTERN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def is_hidden_name(name: Column) -> Column:
    """True for names starting with '.' or '_' (hidden and marker files)."""
    return F.substring(name, 1, 1).isin(".", "_")
