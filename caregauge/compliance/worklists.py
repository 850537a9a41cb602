"""Visit-level worklists for staff follow-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.base import AuditBase
from caregauge.audit.extracts import stress_scores
from caregauge.audit.patients import PATIENT_KEY, aggregate_patient_screens
from caregauge.audit.screening import VISIT_NUMBER_KEY, get_distinct_answers
from caregauge.operators.joins import salted_join
from caregauge.operators.ranking import number_rows
from caregauge.questionnaire import CHECKLISTS, COMMENT
from caregauge.sources.storage import materialize

# Position and text of the screening question on the overall audit scorecard.
QUESTION_ORDER = 16
QUESTION = "Was the screening completed?"


def missed_screen_worklist(verdicts: DataFrame) -> DataFrame:
    """List visits that ``compute_cohort_verdicts`` flags as missed, numbered in patient name order."""
    columns = [
        "patient_name",
        "mrn",
        "admit_ts",
        "visit_number",
        "current_location",
        "provider_name",
    ]
    missed_visits = verdicts.filter("missed = 1").select(*columns).distinct()
    return number_rows(missed_visits, columns, "list_position").orderBy("list_position")


def audit_question_rows(base: AuditBase) -> DataFrame:
    """Return one scorecard row per visit, with ``checked`` set if the patient's first screen was at that clinic."""
    visit_columns = ["mrn", "visit_number", "clinic", "specialty"]
    visits = base.cohort.select(*visit_columns, "period").distinct()
    first_screens = aggregate_patient_screens(stress_scores(base.cohort_answers()))
    return salted_join(
        visits,
        first_screens,
        PATIENT_KEY,
        "left",
        spread_by=visit_columns,
        sized_like=base.cohort,
    ).selectExpr(
        *visit_columns,
        f"{QUESTION_ORDER} AS question_order",
        f"'{QUESTION}' AS question",
        "if(visit_number IS NOT NULL AND first_clinic = clinic AND first_score IS NOT NULL, 1, 0) AS checked",
    )


def comment_review_queue(base: AuditBase) -> DataFrame:
    """List comments entered with no problem selected; ``copied`` flags text repeated from the patient's earlier visits."""
    distinct_answers = materialize(
        get_distinct_answers(base.cohort_answers()), "choices"
    )
    # A visit number has a report row with no problems if every checklist is unanswered or has an empty answer.
    empty_conditions = (
        f"(count_if(item = '{item}') = 0 OR count_if(item = '{item}' AND code = 0) > 0)"
        for item in CHECKLISTS
    )
    no_problem_flags = distinct_answers.groupBy(*VISIT_NUMBER_KEY).agg(
        F.expr(" AND ".join(empty_conditions)).alias("without_problem")
    )
    comments = distinct_answers.filter(
        f"item = '{COMMENT}' AND text IS NOT NULL"
    ).selectExpr(*VISIT_NUMBER_KEY, "text AS comment_text")
    comments = comments.join(no_problem_flags, VISIT_NUMBER_KEY)
    comment_columns = ["mrn", "visit_number", "admit_ts", "comment_text"]
    visits = (
        base.cohort.filter("visit_number IS NOT NULL")
        .select("mrn", "admit_ts", *VISIT_NUMBER_KEY)
        .distinct()
    )
    visit_comments = materialize(
        salted_join(
            visits, comments, VISIT_NUMBER_KEY, "inner", spread_by=["mrn", "admit_ts"]
        ),
        "comments",
    )

    comment_key = ["mrn", "comment_text"]
    first_occurrences = visit_comments.groupBy(*comment_key).agg(
        F.expr("min(admit_ts) AS first_used_ts")
    )
    queue = salted_join(
        visit_comments.filter("without_problem"),
        first_occurrences,
        comment_key,
        "left",
        spread_by=["visit_number", "admit_ts"],
    )
    return queue.selectExpr(
        *comment_columns,
        "coalesce(first_used_ts, admit_ts) AS first_used_ts",
        "if(first_used_ts < admit_ts, 1, 0) AS copied",
    )
