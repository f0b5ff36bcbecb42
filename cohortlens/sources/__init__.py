"""Sources and sinks: declared schemas, table catalogs, sheets and exports."""

from cohortlens.sources.catalog import Catalog, load_tables, table_path
from cohortlens.sources.schemas import SCHEMAS

__all__ = ["Catalog", "SCHEMAS", "load_tables", "table_path"]
