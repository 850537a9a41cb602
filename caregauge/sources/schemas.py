"""Schemas of all input tables, declared as Spark SQL types."""

# Extracts from the patient record system. A row's own id is never null and determines all
# its other columns. Rows may be duplicated, all other columns are nullable, and foreign keys
# are not enforced.
SOURCE_TABLES = {
    "visits": {
        "visit_id": "bigint",
        "patient_id": "bigint",
        "chart_id": "bigint",
        "mrn": "string",
        "visit_number": "string",
        "patient_name": "string",
        "provider_name": "string",
        "admit_ts": "timestamp_ntz",
        "location_id": "bigint",
        "service_id": "bigint",
        "type_code": "string",
        "visit_status": "string",
        "care_level_code": "string",
        "arc_type": "int",
    },
    "locations": {"location_id": "bigint", "name": "string"},
    "location_labels": {"location_id": "bigint", "display_name": "string"},
    "services": {
        "service_id": "bigint",
        "group_code": "string",
        "subgroup_code": "string",
    },
    "service_groups": {"code": "string", "description": "string"},
    "service_subgroups": {"code": "string", "description": "string"},
    "clinical_documents": {
        "document_id": "bigint",
        "visit_id": "bigint",
        "patient_id": "bigint",
        "chart_id": "bigint",
        "document_name": "string",
        "created_ts": "timestamp_ntz",
        "arc_type": "int",
    },
    "observation_entries": {
        "entry_id": "bigint",
        "document_id": "bigint",
        "item_id": "bigint",
        "observation_id": "bigint",
    },
    "list_values": {
        "entry_id": "bigint",
        "patient_id": "bigint",
        "value": "string",
        "created_ts": "timestamp_ntz",
    },
    "text_observations": {"observation_id": "bigint", "value_text": "string"},
}

# Site-specific ids: one row per id, with no nulls.
SETTING_TABLES = {
    "audited_clinics": {"location_id": "bigint"},
    "observation_items": {"item_id": "bigint", "item_name": "string"},
}

TABLES = SOURCE_TABLES | SETTING_TABLES

# Descendant tables of visits in dependency order, each mapped to its parent table and join key.
PARENTS = {
    "clinical_documents": ("visits", "visit_id"),
    "observation_entries": ("clinical_documents", "document_id"),
    "list_values": ("observation_entries", "entry_id"),
    "text_observations": ("observation_entries", "observation_id"),
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
