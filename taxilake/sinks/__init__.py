"""Writers: layer tables, the partitioned JSON export and plain file folders."""

from taxilake.sinks.export import (
    EXPORT_PARTITIONS,
    read_export_folder,
    register_export_table,
    with_year_month,
    write_export,
)
from taxilake.sinks.files import append_csv, append_parquet
from taxilake.sinks.layers import Lakehouse

__all__ = [
    "EXPORT_PARTITIONS",
    "Lakehouse",
    "append_csv",
    "append_parquet",
    "read_export_folder",
    "register_export_table",
    "with_year_month",
    "write_export",
]
