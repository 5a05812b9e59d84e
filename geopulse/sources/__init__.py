"""Readers and writers: Parquet tables, CSV summaries, JSON and GeoJSON documents."""

from geopulse.sources.sinks import (
    read_csv,
    release_file,
    write_csv,
    write_parquet,
)
from geopulse.sources.tables import (
    read_boundaries_geojson,
    read_district_bounds,
    read_event_records,
    read_event_updates,
    table_path,
)

__all__ = [
    "read_boundaries_geojson",
    "read_csv",
    "read_district_bounds",
    "read_event_records",
    "read_event_updates",
    "table_path",
    "release_file",
    "write_csv",
    "write_parquet",
]
