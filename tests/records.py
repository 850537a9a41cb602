"""Test data builders for a site's source tables. All patients, staff and comments in the tests are synthetic."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caregauge.questionnaire import COMMENT, ITEMS
from caregauge.sources.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
ITEM_IDS = {
    item: item_id for item_id, item in enumerate([*ITEMS, "pain_scale", "Score"], 1)
}
CLINIC_RECORD = "Oncology Clinic Record"

LOOKUPS = {
    "audited_clinics": [(location,) for location in range(1, 8)],
    "observation_items": [(item_id, item) for item, item_id in ITEM_IDS.items()],
    "locations": [(location, f"L{location}") for location in range(1, 9)],
    # Locations 2 and 3 share a name, 5 has a duplicate row, 7 has no label, and 8 isn't audited.
    "location_labels": [
        (1, "Clinic A"),
        (2, "Clinic B"),
        (3, "Clinic B"),
        (4, "Clinic C"),
        (5, "Clinic D"),
        (5, "Clinic D"),
        (6, "Multispecialty Clinic"),
        (8, "Elsewhere"),
    ],
    "services": [
        (0, "MED", "ENT"),
        (1, "NEU", "GEN"),
        (2, "SUR", "ENT"),
        (3, "SUR", "TX"),
        (4, "PED", "TX"),
        (5, "OTH", "TX"),
        (6, "RAD", "ENT"),
        (7, "OTH", "GEN"),
        (8, "XXX", "ENT"),
        (9, "MED", None),
    ],
    "service_groups": [
        ("MED", "Medicine"),
        ("NEU", "Neurology"),
        ("SUR", "Surgery"),
        ("PED", "Pediatrics"),
        ("RAD", "Radiation Medicine"),
        ("OTH", "Other"),
    ],
    "service_subgroups": [
        ("ENT", "Adult Otolaryngology"),
        ("TX", "Marrow Transplant"),
        ("GEN", "General"),
    ],
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_rows(
    rows: list[dict], table: str, data_dir: Path | str, part: int = 0
) -> None:
    """Write ``rows`` as a Parquet part file of a table. Uses an atomic rename, as streaming file sources require."""
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path / "_incoming")
    (path / "_incoming").rename(path / f"part-{part}.parquet")


class Records:
    """Builder for a site's source rows. Visits and documents default to values that pass the audit filters."""

    def __init__(self):
        self.rows = {
            name: [dict(zip(TABLES[name], row)) for row in LOOKUPS.get(name, [])]
            for name in TABLES
        }
        # Start above 2^53 to expose precision loss if an ID is cast to double.
        self._ids = count(2**53 + 1)

    def _add(self, table: str, row: dict) -> dict:
        self.rows[table].append(row)
        return row

    def visit(
        self, patient: int, admitted: str = "2015-03-10 09:00", **columns
    ) -> dict:
        visit_id = next(self._ids)
        defaults = {
            "visit_id": visit_id,
            "patient_id": patient,
            "chart_id": patient + 1000,
            "mrn": f"M{patient}",
            "visit_number": f"V{visit_id}",
            "patient_name": f"Patient {patient}",
            "provider_name": "Provider 1",
            "admit_ts": at(admitted),
            "location_id": 1,
            "service_id": 9,
            "type_code": "Outpatient",
            "visit_status": "DSC",
            "care_level_code": "FollowUp",
            "arc_type": 0,
        }
        return self._add("visits", defaults | columns)

    def document(self, visit: dict, **overrides) -> dict:
        """Add a document. Keywords that name an item set its answer or list of answers; others override columns."""
        answers = {item: overrides.pop(item) for item in ITEM_IDS if item in overrides}
        defaults = {
            "document_id": next(self._ids),
            **{name: visit[name] for name in ("visit_id", "patient_id", "chart_id")},
            "document_name": CLINIC_RECORD,
            "created_ts": visit["admit_ts"] and visit["admit_ts"] + timedelta(hours=1),
            "arc_type": 0,
        }
        document = self._add("clinical_documents", defaults | overrides)
        for item, values in answers.items():
            self._answer(
                document, item, values if isinstance(values, list) else [values]
            )
        return document

    def _answer(self, document: dict, item: str, values: list) -> None:
        def add_entry(observation_id: int | None) -> dict:
            foreign_keys = dict(
                document_id=document["document_id"],
                item_id=ITEM_IDS[item],
                observation_id=observation_id,
            )
            return self._add(
                "observation_entries", {"entry_id": next(self._ids), **foreign_keys}
            )

        if item == COMMENT:
            for text in values:
                observation_id = add_entry(next(self._ids))["observation_id"]
                self._add(
                    "text_observations",
                    {"observation_id": observation_id, "value_text": text},
                )
        else:
            document_fields = {
                name: document[name] for name in ("patient_id", "created_ts")
            }
            entry_id = add_entry(None)["entry_id"]
            for value in values:
                self._add(
                    "list_values",
                    {"entry_id": entry_id, "value": value, **document_fields},
                )

    def write(self, data_dir: Path | str) -> str:
        for table, rows in self.rows.items():
            write_rows(rows, table, data_dir)
        return str(data_dir)
