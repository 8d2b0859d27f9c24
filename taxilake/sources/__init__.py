"""Readers: the landed trip rows, the zone lookups, landed files and catalog tables."""

from taxilake.sources.tables import read_named_table, table_path
from taxilake.sources.trips import (
    landed_files_in_month_range,
    read_landed_trips,
    rows_of_files,
    rows_of_folders,
    trips_of_folder,
)
from taxilake.sources.zones import (
    read_zone_csv,
    snapshot_as_dimension_input,
    write_zone_csv,
    zone_snapshot,
)

__all__ = [
    "landed_files_in_month_range",
    "read_landed_trips",
    "read_named_table",
    "read_zone_csv",
    "rows_of_files",
    "rows_of_folders",
    "snapshot_as_dimension_input",
    "table_path",
    "trips_of_folder",
    "write_zone_csv",
    "zone_snapshot",
]
