"""Extract one table per questionnaire item. Each function takes ``AuditBase.cohort_answers()``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.answers import DOCUMENT_DETAILS
from caregauge.audit.base import VISIT_KEY
from caregauge.functions.problem_sets import bitmask_to_indicators_sql
from caregauge.functions.scores import parse_numeric_answer
from caregauge.functions.text import as_yes_no
from caregauge.questionnaire import ATTESTED, COMMENT, DECLINED, NUMERIC_ITEMS, SCORE


def _extract_text_answers(answers: DataFrame, item: str, output_col: str) -> DataFrame:
    return (
        answers.filter(f"item = '{item}'")
        .selectExpr(*VISIT_KEY, *DOCUMENT_DETAILS, f"value AS {output_col}")
        .distinct()
    )


def stress_scores(answers: DataFrame) -> DataFrame:
    """Return distinct raw scores per visit and document timestamp. The same score at two times counts as two screens."""
    return _extract_text_answers(answers, SCORE, "score")


def screening_comments(answers: DataFrame) -> DataFrame:
    """Return distinct comments per visit and document timestamp, including null and empty ones."""
    return _extract_text_answers(answers, COMMENT, "comment_text")


def attested_screen(answers: DataFrame) -> DataFrame:
    """Return each visit's maximum answer to "screened in the last 45 days?". An invalid '2' therefore overrides a 'Yes'."""
    attested = F.max(as_yes_no("value")).alias("attested")
    return answers.filter(f"item = '{ATTESTED}'").groupBy(*VISIT_KEY).agg(attested)


def screening_declined(answers: DataFrame) -> DataFrame:
    """Return each visit's distinct answers to "declined?". Conflicting answers produce separate rows."""
    return (
        answers.filter(f"item = '{DECLINED}'")
        .select(*VISIT_KEY, as_yes_no("value").alias("declined"))
        .distinct()
    )


def aggregate_checklist_bitmasks(answers: DataFrame) -> DataFrame:
    """Aggregate the ``problems`` bitmask per visit and checklist ``item``; an unanswered checklist has no row."""
    return (
        answers.filter("problems IS NOT NULL")
        .groupBy(*VISIT_KEY, "item")
        .agg(F.expr("bit_or(problems) AS problems"))
    )


def build_checklist_indicators(answers: DataFrame, item: str) -> DataFrame:
    """Expand a checklist into a total and a 0/1 column per problem. Even an unrecognized answer produces a row."""
    indicator_exprs = (
        f"{sql} AS {name}"
        for name, sql in bitmask_to_indicators_sql(item, "problems").items()
    )
    return aggregate_checklist_bitmasks(answers.filter(f"item = '{item}'")).selectExpr(
        *VISIT_KEY, *indicator_exprs
    )


def unreadable_answers(answers: DataFrame) -> DataFrame:
    """Return scores and yes/no answers that fail numeric parsing, with their visit. The audit treats them as null."""
    is_unparseable = (
        F.col("item").isin(*NUMERIC_ITEMS)
        & F.expr("value IS NOT NULL")
        & parse_numeric_answer().isNull()
    )
    return (
        answers.filter(is_unparseable)
        .select("visit_id", "mrn", "visit_number", "admit_ts", "item", "value")
        .distinct()
    )
