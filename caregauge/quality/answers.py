"""Data quality checks for malformed answers, unmapped labels, and mismatched or duplicate documents."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.answers import ENTRY_TABLES, get_item_entries
from caregauge.audit.cohort import VISIT_ARCHIVE
from caregauge.functions.problem_sets import answer_bitmask
from caregauge.functions.scores import parse_numeric_answer, as_flag, is_on_scale
from caregauge.functions.text import fold, is_blank, text_equals
from caregauge.operators.joins import salted_join
from caregauge.questionnaire import CHECKLISTS, ITEMS, NUMERIC_ITEMS, SCORE
from caregauge.sources.storage import materialize
from caregauge.sources.tables import Site


def _item_values(site: Site, items: Collection[str]) -> DataFrame:
    """Return the list_values rows for ``items``, whether or not they are linked to a document."""
    site.open("list_values", *ENTRY_TABLES)
    return site["list_values"].join(
        get_item_entries(site, items).select("entry_id", "item").distinct(), "entry_id"
    )


def malformed_answers(site: Site) -> DataFrame:
    """Return blank, non-numeric or out-of-range scores and yes/no answers, with the reason in ``fault``."""
    number = F.col("number")
    in_range = F.when(F.col("item") == SCORE, is_on_scale(number)).otherwise(
        number.isin(0, 1)
    )
    fault = (
        F.when(is_blank("value"), "blank")
        .when(number.isNull(), "not_a_number")
        .when(~in_range, "out_of_range")
    )
    values = (
        _item_values(site, NUMERIC_ITEMS)
        .filter("value IS NOT NULL")
        .withColumn("number", parse_numeric_answer())
    )
    return values.withColumn("fault", fault).filter("fault IS NOT NULL").drop("number")


def answer_label_inventory(site: Site) -> DataFrame:
    """Return usage counts for each checklist label, and whether it maps to a report column."""
    values = _item_values(site, CHECKLISTS).withColumn("label", fold("value"))
    label_counts = values.groupBy("item", "label").agg(
        F.expr("count(*) AS value_rows"),
        F.expr("count(DISTINCT value) AS spellings"),
        F.expr("count(DISTINCT patient_id) AS patients"),
    )
    return label_counts.withColumn("listed", as_flag(answer_bitmask("label") != 0))


def document_match_losses(site: Site) -> DataFrame:
    """Count questionnaire entries by item and by which of the four matching rules their document passes."""
    site.open("visits", "clinical_documents", *ENTRY_TABLES)
    visits = site["visits"].selectExpr(
        "visit_id",
        "patient_id AS visit_patient",
        "chart_id AS visit_chart",
        f"{VISIT_ARCHIVE} AS visit_archive",
    )
    name_match = as_flag(text_equals("document_name", site.policy.clinic_record)).alias(
        "name_match"
    )
    match_columns = ["visit_id", "patient_id", "chart_id", "arc_type"]
    documents = site["clinical_documents"].select(
        "document_id", *match_columns, name_match
    )
    match_flags = {
        "patient_match": as_flag("patient_id = visit_patient"),
        "name_match": F.col("name_match"),
        "chart_match": as_flag("chart_id = visit_chart"),
        "archive_match": as_flag("arc_type = visit_archive"),
    }
    flagged_documents = (
        documents.distinct()
        .join(visits.distinct(), "visit_id")
        .withColumns(match_flags)
    )
    entries = (
        get_item_entries(site, ITEMS)
        .select("entry_id", "document_id", "item")
        .distinct()
    )
    return (
        entries.join(flagged_documents, "document_id")
        .groupBy("item", *match_flags)
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count(DISTINCT visit_id) AS visit_count"),
        )
    )


def duplicate_documents(site: Site) -> DataFrame:
    """Return documents with the same answers as an earlier document for the same visit and patient.

    Answer sets are compared by size and an order-independent 128-bit fingerprint, which avoids
    collecting each set into a single row.
    """
    site.open("clinical_documents", "observation_entries", "list_values")
    entries = (
        site["observation_entries"]
        .select("entry_id", "document_id", "item_id")
        .dropna()
        .distinct()
    )
    answers = site["list_values"].filter("value IS NOT NULL").join(entries, "entry_id")
    fingerprints = (
        answers.select("document_id", "item_id", fold("value").alias("value"))
        .distinct()
        .groupBy("document_id")
        .agg(
            F.expr("count(*) AS answers"),
            *(
                F.expr(
                    f"bit_xor(xxhash64({seed}, item_id, value)) AS fingerprint_{seed}"
                )
                for seed in (1, 2)
            ),
        )
    )
    documents = site["clinical_documents"].select(
        "document_id", "visit_id", "patient_id", "created_ts"
    )
    valid_documents = documents.dropna(
        subset=["visit_id", "patient_id"]
    ).dropDuplicates(["document_id"])
    fingerprinted = materialize(
        valid_documents.join(fingerprints, "document_id"), "document-contents"
    )

    dedup_key = ["visit_id", "patient_id", "answers", "fingerprint_1", "fingerprint_2"]
    earliest_id = F.expr(
        "min(struct(created_ts IS NULL, created_ts, document_id)).document_id AS original_id"
    )
    originals = (
        fingerprinted.groupBy(*dedup_key)
        .agg(earliest_id, F.expr("count(*) AS saved"))
        .filter("saved > 1")
    )
    return (
        salted_join(
            fingerprinted, originals, dedup_key, "inner", spread_by=["document_id"]
        )
        .filter("document_id <> original_id")
        .select("document_id", "visit_id", "patient_id", "original_id", "answers")
    )
