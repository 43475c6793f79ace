"""Reading source tables and user SQL, and writing sinks."""

from rebuy.sources.sinks import open_table, replace_partitions, replace_table, stage, upsert, write_csv, write_scores
from rebuy.sources.store import output_path, shared_dir
from rebuy.sources.tables import read_query, read_source, read_table, register_sources

__all__ = [
    "open_table",
    "output_path",
    "read_query",
    "read_source",
    "read_table",
    "register_sources",
    "replace_partitions",
    "replace_table",
    "shared_dir",
    "stage",
    "upsert",
    "write_csv",
    "write_scores",
]
