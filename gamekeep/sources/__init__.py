from gamekeep.sources.tables import (
    SOURCE_NAMES,
    SOURCE_SCHEMAS,
    Sources,
    conform,
    read_jdbc_source,
    read_parquet_source,
)

__all__ = [
    "SOURCE_NAMES",
    "SOURCE_SCHEMAS",
    "Sources",
    "conform",
    "read_jdbc_source",
    "read_parquet_source",
]
