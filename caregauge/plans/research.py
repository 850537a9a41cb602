"""Publish de-identified screening histories for research, with patient identifiers and dates removed."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.problem_sets import bitmask_positions, problem_field
from caregauge.history.summary import build_summary_with_problems
from caregauge.operators.sequences import with_history
from caregauge.questionnaire import CHECKLISTS
from caregauge.sources.editions import next_edition
from caregauge.sources.storage import materialize, write_table
from caregauge.sources.tables import Site

# SHA-256 block size in bytes, and the HMAC inner and outer pads (RFC 2104).
_BLOCK, _INNER_PAD, _OUTER_PAD = 64, 0x36, 0x5C


def pseudonymize(column: str, secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of a column as text. The key appears in the query plan, so protect Spark logs too."""
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    key = secret.encode()
    key = (key if len(key) <= _BLOCK else hashlib.sha256(key).digest()).ljust(
        _BLOCK, b"\0"
    )

    def hash_with_key(pad: int, message: Column) -> Column:
        return F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in key)), message), 256)

    return hash_with_key(
        _OUTER_PAD,
        F.unhex(hash_with_key(_INNER_PAD, F.col(column).cast("string").cast("binary"))),
    )


def _deidentify_visits(visits: DataFrame, subject_key: Column) -> DataFrame:
    labels = F.sort_array(
        F.transform(
            bitmask_positions("problems"),
            lambda position: problem_field("label", position),
        )
    )
    return with_history(
        visits, "patient_id", ["admit_ts", "visit_id"], first=["admit_ts"]
    ).select(
        subject_key,
        F.col("position").alias("visit_order"),
        F.expr(
            "datediff(to_date(admit_ts), to_date(coalesce(first_admit_ts, admit_ts))) AS study_day"
        ),
        *("care_level_code", "score", "attested", "declined"),
        F.array_join(labels, "|").alias("problems"),
        F.concat_ws(
            "|", *(F.when(F.col(f"has_{item}"), item) for item in sorted(CHECKLISTS))
        ).alias("answered_checklists"),
    )


def release_histories(site: Site, secret: str, folder: str) -> DataFrame:
    """Publish and return the ``release`` table, with one row per eligible visit.

    Visits are numbered per patient, and dates become day offsets from the patient's first visit. The ``subjects``
    table maps pseudonyms back to patients and must not leave the site. Both tables are published atomically as the
    folder's ``current_snapshot``, so an interrupted run never pairs a release with another run's subjects.
    Releases that share a secret can be linked.
    """
    subject_key = pseudonymize("patient_id", secret).alias("subject_key")
    with next_edition(site.spark, folder) as snapshot_path:
        visits = materialize(build_summary_with_problems(site), "summary")
        write_table(
            visits.select("patient_id").distinct().select(subject_key, "patient_id"),
            f"{snapshot_path}/subjects",
        )
        return write_table(
            _deidentify_visits(visits, subject_key), f"{snapshot_path}/release"
        )
