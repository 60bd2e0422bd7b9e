"""Reading and writing tables."""

from souk.sources.position import POSITION, dense_ordinal, with_parquet_position
from souk.sources.tables import MARKETPLACE_TABLES, read_table, table_path
from souk.sources.csv import MISSING_TOKENS, read_csv, write_csv

__all__ = [
    "MARKETPLACE_TABLES",
    "MISSING_TOKENS",
    "POSITION",
    "dense_ordinal",
    "read_csv",
    "read_table",
    "table_path",
    "with_parquet_position",
    "write_csv",
]
