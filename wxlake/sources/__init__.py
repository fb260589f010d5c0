"""Readers: yearly observation files, station files, the lake and stored tables."""

from wxlake.sources.lake import read_table, scan_lake, LAKE_SCHEMA
from wxlake.sources.observations import (
    clean_line,
    parse_observation_lines,
    raw_fields,
    read_observation_csv,
    read_observation_files,
    read_raw_csv,
    with_clean_names,
)
from wxlake.sources.stations import parse_station_lines, read_station_file

__all__ = [
    "LAKE_SCHEMA",
    "clean_line",
    "parse_observation_lines",
    "parse_station_lines",
    "raw_fields",
    "read_observation_csv",
    "read_observation_files",
    "read_raw_csv",
    "read_station_file",
    "read_table",
    "scan_lake",
    "with_clean_names",
]
