"""Staleness detection for stored pipeline stages.

Each stage is written with a manifest: a fingerprint of each input, plus a unique id that downstream stages record in
their own manifests. Staleness never depends on which of two files has the older timestamp.
"""

import hashlib
import json
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from caregauge.sources import files
from caregauge.sources.storage import write_table

_MANIFEST_FILE = "_stamp.json"


def fingerprint(value: object) -> str:
    """Hash a value composed of JSON-serializable types and dataclasses."""
    return hashlib.sha256(
        json.dumps(value, sort_keys=True, default=vars).encode()
    ).hexdigest()[:32]


def files_fingerprint(df: DataFrame) -> str | None:
    """Hash the path, size and modification time of each input file without reading it. Return None if there are none."""
    paths = [unquote(path) for path in df.inputFiles()]
    return fingerprint(files.stat_files(df.sparkSession, paths)) if paths else None


class StageManifest(NamedTuple):
    id: str
    inputs: Mapping[str, str | None]

    def changed(self, inputs: Mapping[str, str | None]) -> list[str]:
        """Return the names of inputs whose fingerprint has changed. Unavailable inputs (None) are skipped."""
        return [
            name
            for name, current in inputs.items()
            if current is not None and current != self.inputs.get(name)
        ]


def read_manifest(spark: SparkSession, folder: str) -> StageManifest | None:
    """Read the manifest of the stage in ``folder``, or return None if the stage is missing or partially written."""
    metadata = files.read_metadata(spark, folder, _MANIFEST_FILE)
    return metadata and StageManifest(**metadata)


def write_stage(
    df: DataFrame, folder: str, inputs: Mapping[str, str | None]
) -> DataFrame:
    """Write ``df`` with ``write_table`` and add a manifest. Fingerprint the ``inputs`` before reading them."""
    stored_df = write_table(df, folder)
    files.write_note(
        df.sparkSession,
        folder,
        _MANIFEST_FILE,
        StageManifest(uuid.uuid4().hex, inputs)._asdict(),
    )
    return stored_df
