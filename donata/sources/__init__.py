"""Readers, declared schemas and strict parsing of landed JSON Lines."""

from donata.sources.json_lines import (
    RECORD_FIELDS,
    landed_records,
    object_uris,
    parse_landed_lines,
    read_json_declared,
    read_json_files,
    read_json_objects,
    read_landed_objects,
    repaired_records,
    valid_records,
)
from donata.sources.tables import (
    DONATIONS_SCHEMA,
    LANDING_SCHEMA,
    TAXONOMY_SCHEMA,
    read_donations,
    read_landing,
    read_taxonomy,
    table_path,
)
from donata.sources.views import register_view, select_by_value

__all__ = [
    "DONATIONS_SCHEMA",
    "LANDING_SCHEMA",
    "RECORD_FIELDS",
    "TAXONOMY_SCHEMA",
    "landed_records",
    "object_uris",
    "parse_landed_lines",
    "read_donations",
    "read_json_declared",
    "read_json_files",
    "read_json_objects",
    "read_landed_objects",
    "read_landing",
    "read_taxonomy",
    "register_view",
    "repaired_records",
    "select_by_value",
    "table_path",
    "valid_records",
]
