"""Readers and parsers that turn lines of files into typed tables."""

from tessera.sources.corpus import corpus_scan, corpus_scan_files, corpus_size, documents
from tessera.sources.edges import parse_edges, validate_edges
from tessera.sources.lines import filter_prefix, read_lines, read_numbered_lines, skip_preamble
from tessera.sources.results import read_result_folders, read_results, tsv_lines, write_results
from tessera.sources.stations import parse_fixed_width, parse_stations, validate_stations
from tessera.sources.trees import TREE_COLUMNS, parse_delimited, parse_trees, record_lines, validate_trees

__all__ = [
    "TREE_COLUMNS", "corpus_scan", "corpus_scan_files", "corpus_size", "documents",
    "filter_prefix", "parse_delimited", "parse_edges", "parse_fixed_width", "parse_stations", "parse_trees",
    "read_lines", "read_numbered_lines", "read_result_folders", "read_results", "record_lines",
    "skip_preamble", "tsv_lines", "validate_edges", "validate_stations", "validate_trees",
    "write_results",
]
