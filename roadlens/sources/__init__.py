"""Where crash tables come from and where results go."""

from roadlens.sources.catalog import (
    FORMATS,
    CrashTables,
    TableSource,
    UnsupportedFormatError,
    as_strings,
    check_format,
    folder_sources,
    load_table,
    read_result,
    read_table,
)

__all__ = [
    "FORMATS",
    "CrashTables",
    "TableSource",
    "UnsupportedFormatError",
    "as_strings",
    "check_format",
    "folder_sources",
    "load_table",
    "read_result",
    "read_table",
]
