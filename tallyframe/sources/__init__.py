"""Readers: Parquet tables, strict delimited-text scanners and landed-line parsing."""

from tallyframe.sources.landed import classify_lines, file_kind, load_kind, parse_kind
from tallyframe.sources.tables import read_table, table_path
from tallyframe.sources.text import (
    route_by_filename,
    scan_lines,
    scan_movie_folder,
    scan_movies,
    scan_ratings,
    scan_scores,
    scan_trips,
    scan_videos,
)

__all__ = [
    "classify_lines",
    "file_kind",
    "load_kind",
    "parse_kind",
    "read_table",
    "route_by_filename",
    "scan_lines",
    "scan_movie_folder",
    "scan_movies",
    "scan_ratings",
    "scan_scores",
    "scan_trips",
    "scan_videos",
    "table_path",
]
