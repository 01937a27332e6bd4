"""Table, file and page sources, and the sinks that write results."""

from tablewise.sources.files import (
    load_table,
    read_csv,
    read_pages,
    read_whitespace,
    save_table,
    write_csv,
)
from tablewise.sources.tables import (
    MissingColumnsError,
    align_schema,
    read_table,
    require_columns,
)

__all__ = [
    "MissingColumnsError",
    "align_schema",
    "load_table",
    "read_csv",
    "read_pages",
    "read_table",
    "read_whitespace",
    "require_columns",
    "save_table",
    "write_csv",
]
