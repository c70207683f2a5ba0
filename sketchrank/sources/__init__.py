"""Readers and writers: tables, NDJSON drawings, header CSV, edge lists, rank files, text sinks."""

from sketchrank.sources.tables import ARRIVAL, read_table
from sketchrank.sources.drawings import (
    DRAWING_RECORD_SCHEMA,
    parse_drawing_lines,
    quarantined_lines,
    read_drawings,
    read_drawings_ndjson_lines,
)
from sketchrank.sources.csv import read_header_csv
from sketchrank.sources.edges import read_edge_lines, read_edges
from sketchrank.sources.ranks import read_ranks
from sketchrank.sources.sinks import (
    count_report,
    numbered_lines,
    save_adjacency,
    with_fixed5,
    write_counts,
    write_lines,
    write_ranks,
)

__all__ = [
    "ARRIVAL", "read_table", "DRAWING_RECORD_SCHEMA", "parse_drawing_lines",
    "quarantined_lines", "read_drawings", "read_drawings_ndjson_lines", "read_header_csv",
    "read_edge_lines", "read_edges", "read_ranks", "save_adjacency", "with_fixed5", "count_report", "numbered_lines", "write_counts",
    "write_lines", "write_ranks",
]
