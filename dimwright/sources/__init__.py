"""Declared schemas, table readers and the versioned table store."""

from dimwright.sources.tables import (
    ATTRIBUTE_COLUMNS,
    DEPARTMENTS_SCHEMA,
    EMPLOYEES_SCHEMA,
    MEASURE_COLUMNS,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    read_departments,
    read_employees,
    read_staging,
    table_path,
)

__all__ = [
    "ATTRIBUTE_COLUMNS",
    "DEPARTMENTS_SCHEMA",
    "EMPLOYEES_SCHEMA",
    "MEASURE_COLUMNS",
    "STAGING_COLUMNS",
    "STAGING_SCHEMA",
    "read_departments",
    "read_employees",
    "read_staging",
    "table_path",
]
