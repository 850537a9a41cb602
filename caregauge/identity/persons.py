"""Resolve patient IDs into persons: connected components of IDs linked by shared MRNs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.text import is_blank
from caregauge.history.coverage import COVERED_SQL, with_window_totals
from caregauge.operators.components import connected_components
from caregauge.operators.joins import salted_join
from caregauge.sources.storage import materialize


def record_numbers(visits: DataFrame) -> DataFrame:
    """Materialize the distinct (patient_id, mrn) pairs. Blank MRNs become null so they never link patients."""
    mrn = F.when(~is_blank("mrn"), F.col("mrn")).alias("mrn")
    return materialize(
        visits.filter("patient_id IS NOT NULL").select("patient_id", mrn).distinct(),
        "record-numbers",
    )


def find_merged_patients(records: DataFrame) -> DataFrame:
    """Map each non-canonical patient_id to its person_id, the lowest ID in its connected component."""
    # Link each patient to the MRN's lowest patient ID so the edge count stays linear for widely shared MRNs.
    mrn_stats = records.groupBy("mrn").agg(
        F.expr("min(patient_id) AS lowest"), F.expr("count(*) AS patients")
    )
    edges = salted_join(
        records,
        mrn_stats.filter("patients > 1"),
        ["mrn"],
        "inner",
        spread_by=["patient_id"],
    )
    return connected_components(edges.select("patient_id", "lowest")).toDF(
        "patient_id", "person_id"
    )


def patient_identity_clusters(visits: DataFrame) -> DataFrame:
    """Return each patient ID with its person_id (the cluster's lowest ID) and the cluster's ID and MRN counts."""
    records = record_numbers(visits)
    members = salted_join(
        records,
        find_merged_patients(records),
        ["patient_id"],
        "left",
        spread_by=["mrn"],
    )
    members = materialize(
        members.withColumn("person_id", F.coalesce("person_id", "patient_id")),
        "members",
    )
    cluster_sizes = members.groupBy("person_id").agg(
        F.expr("count(DISTINCT patient_id) AS person_patients"),
        F.expr("count(DISTINCT mrn) AS person_mrns"),
    )
    patients = members.select("patient_id", "person_id").distinct()
    joined = salted_join(
        patients,
        cluster_sizes,
        ["person_id"],
        "inner",
        spread_by=["patient_id"],
        sized_like=members,
    )
    return joined.select("patient_id", "person_id", "person_patients", "person_mrns")


def merged_patient_lookback(
    summary: DataFrame, visits: DataFrame, lookback_days: int
) -> DataFrame:
    """Compare lookback score counts by patient ID and by person for visits of persons with multiple patient IDs."""
    merged = find_merged_patients(record_numbers(visits))
    members = merged.selectExpr(
        "explode(array(patient_id, person_id)) AS patient_id", "person_id"
    ).distinct()
    linked_visits = salted_join(
        summary,
        members,
        ["patient_id"],
        "inner",
        spread_by=["visit_id"],
        sized_like=visits,
    )
    linked_visits = linked_visits.select(
        "visit_id",
        "patient_id",
        "person_id",
        "admit_ts",
        "score",
        "attested",
        "declined",
    )
    linked_visits = materialize(linked_visits, "split-histories")
    patient_totals = with_window_totals(linked_visits, "patient_id", lookback_days)
    return (
        with_window_totals(linked_visits, "person_id", lookback_days)
        .join(
            patient_totals.selectExpr(
                "visit_id", "window_scores AS own_scores", COVERED_SQL
            ),
            "visit_id",
        )
        .selectExpr(
            "visit_id",
            "patient_id",
            "person_id",
            "own_scores",
            "window_scores AS person_scores",
            "int(covered = 0 AND window_scores > 0) AS newly_covered",
        )
    )
