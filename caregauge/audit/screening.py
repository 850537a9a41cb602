"""Join answers and patient history to each visit.

Answers are joined on visit number rather than visit ID. Visits that share a number therefore share
answers, and each visit has one row per combination of its distinct answers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.audit.base import VISIT_KEY, AuditBase
from caregauge.audit.patients import (
    FIRST_SCREEN_COLUMNS,
    PATIENT_KEY,
    build_patient_history,
)
from caregauge.functions.text import as_yes_no
from caregauge.operators.joins import (
    left_join_salting_nulls,
    salted_join,
    null_salted_key,
)
from caregauge.operators.products import LargeProducts
from caregauge.questionnaire import ATTESTED, CHECKLISTS, COMMENT, DECLINED, SCORE
from caregauge.sources.storage import materialize

VISIT_NUMBER_KEY = ["visit_number", "period"]
# Cohort rows are deduplicated on these columns when building screening rows.
SCREENED_VISIT_COLUMNS = (
    "patient_name",
    "mrn",
    "visit_number",
    "clinic",
    "service",
    "specialty",
    "admit_ts",
    "type_code",
    "care_level_code",
    "period",
)
_VISIT_IDENTITY_COLUMNS = ["visit_number", "admit_ts", "mrn", "patient_name"]
# Maps each item to its output column name and the SQL that reads its value from ``get_distinct_answers``.
_ANSWER_COLUMNS = {
    SCORE: ("score", "text"),
    ATTESTED: ("attested", "int(code)"),
    DECLINED: ("declined", "int(code)"),
    **{item: (item, "code") for item in CHECKLISTS},
    COMMENT: ("comment_text", "text"),
}


def get_distinct_answers(answers: DataFrame) -> DataFrame:
    """Return the distinct answers per visit number and ``item``, as ``text`` or ``code``, including null answers.

    All distinct scores, refusals and comments are kept. Other items are first aggregated to one value per visit.
    """
    yes_no, item = as_yes_no("value"), F.col("item")
    text = F.when(item.isin(SCORE, COMMENT), F.col("value"))
    refusal = F.when(item == DECLINED, yes_no)
    per_visit = (
        answers.filter("visit_number IS NOT NULL")
        .groupBy(*VISIT_KEY, "item", text.alias("text"), refusal.alias("refusal"))
        .agg(
            F.max(F.when(item == ATTESTED, yes_no)).alias("attested"),
            F.expr("bit_or(problems) AS problems"),
        )
    )
    return per_visit.selectExpr(
        *VISIT_NUMBER_KEY,
        "item",
        "text",
        "coalesce(refusal, attested, problems) AS code",
    ).distinct()


def find_skewed_visit_numbers(
    cohort: DataFrame, answers: DataFrame
) -> LargeProducts | None:
    """Find visit numbers with too many answers or report rows for a single task.

    Each item's distinct answer count is estimated by linear counting over a 64-bit bitmap, so one aggregation with
    map-side combine yields all cardinalities. If a bitmap is saturated, every answer is assumed to be distinct.
    """
    hash_bits = answers.selectExpr(
        *VISIT_NUMBER_KEY,
        "item",
        "shiftleft(1L, int(xxhash64(value, problems) & 63)) AS drawn",
    )
    rows = hash_bits.unionByName(
        cohort.select(*VISIT_NUMBER_KEY), allowMissingColumns=True
    ).filter("visit_number IS NOT NULL")
    counts = rows.groupBy(*VISIT_NUMBER_KEY).agg(
        F.expr("count_if(item IS NULL) AS visits"),
        F.expr("count(item) AS answers"),
        *(
            F.expr(f"bit_count(bit_or(if(item = '{item}', drawn, 0L))) AS {item}")
            for item in _ANSWER_COLUMNS
        ),
    )
    cardinalities = (
        f"if({item} = 64, answers, greatest(log(63 / 64, 1 - {item} / 64), 1))"
        for item in _ANSWER_COLUMNS
    )
    size_sql = (
        f"greatest(pow(visits, 2) * {' * '.join(cardinalities)}, answers) AS size"
    )
    return LargeProducts.sized(
        counts.selectExpr(*VISIT_NUMBER_KEY, size_sql), VISIT_NUMBER_KEY
    )


def _build_answer_combinations(distinct_answers: DataFrame) -> DataFrame:
    """Return one row per visit number and answer combination. Uses ``collect_list``, so keys must not be skewed."""
    collect_exprs = (
        F.expr(
            f"collect_list(struct({value_sql} AS value)) FILTER (WHERE item = '{item}') AS {name}"
        )
        for item, (name, value_sql) in _ANSWER_COLUMNS.items()
    )
    combinations = distinct_answers.groupBy(*VISIT_NUMBER_KEY).agg(*collect_exprs)
    for name, _ in _ANSWER_COLUMNS.values():
        combinations = combinations.withColumn(
            name, F.expr(f"explode_outer({name}.value)")
        )
    return combinations


def _join_answers(
    visits: DataFrame, answers: DataFrame, skewed_keys: LargeProducts | None
) -> DataFrame:
    if skewed_keys is None:
        # No visit number is skewed, so all the aggregations can share one shuffle.
        distinct_answers = get_distinct_answers(
            answers.filter("visit_number IS NOT NULL").repartition(*VISIT_NUMBER_KEY)
        )
        return left_join_salting_nulls(
            visits,
            _build_answer_combinations(distinct_answers),
            VISIT_NUMBER_KEY,
            spread_by=_VISIT_IDENTITY_COLUMNS,
        )
    visits = materialize(visits, "visits")
    distinct_answers = materialize(
        get_distinct_answers(skewed_keys.only(answers)), "choices"
    )
    combinations = skewed_keys.only(visits).select(*VISIT_NUMBER_KEY).distinct()
    for item, (name, value_sql) in _ANSWER_COLUMNS.items():
        combinations = skewed_keys.multiply(
            combinations,
            distinct_answers.filter(f"item = '{item}'").selectExpr(
                *VISIT_NUMBER_KEY, f"{value_sql} AS {name}"
            ),
        )
    non_skewed_rows = _join_answers(
        skewed_keys.others(visits), skewed_keys.others(answers), None
    )
    return non_skewed_rows.unionByName(skewed_keys.multiply(combinations, visits))


def join_patient_history(cohort: DataFrame, history: DataFrame) -> DataFrame:
    """Left join the cohort's distinct visits to ``history`` on the patient key."""
    visits = cohort.select(*SCREENED_VISIT_COLUMNS)
    return salted_join(
        visits,
        history,
        PATIENT_KEY,
        "left",
        spread_by=_VISIT_IDENTITY_COLUMNS,
        distinct=True,
    )


def assemble_screening(
    cohort: DataFrame,
    answers: DataFrame,
    history: DataFrame,
    skewed_keys: LargeProducts | None,
) -> DataFrame:
    """Join the cohort's distinct visits to ``answers`` by visit number and to ``history`` by patient.

    A visit counts as screened if it has a score, is attested or declined, or its patient has a positive
    lookback count. First-screen columns are populated only for visits at the clinic of that screen.
    Each join input is already distinct, so the wide result needs no deduplication. Rows for
    ``skewed_keys`` (from ``find_skewed_visit_numbers``) are built across many tasks, one join at a time.
    """
    visits = _join_answers(join_patient_history(cohort, history), answers, skewed_keys)
    no_problem_sql = " AND ".join(f"coalesce({item}, 0) = 0" for item in CHECKLISTS)
    return visits.selectExpr(
        *SCREENED_VISIT_COLUMNS,
        "score",
        "lookback_count",
        "if(lookback_count > 0 OR attested = 1 OR declined = 1 OR score IS NOT NULL, 1, 0) AS screened",
        "nullif(period_count, 0) AS period_count",
        *CHECKLISTS,
        "comment_text",
        "int(comment_text IS NOT NULL) AS commented",
        f"int(comment_text IS NOT NULL AND {no_problem_sql}) AS comment_without_problem",
        "attested",
        "declined",
        *(
            f"if(first_clinic = clinic, {name}, NULL) AS {name}"
            for name in FIRST_SCREEN_COLUMNS
        ),
    )


def filter_numbered_visits(screening: DataFrame) -> DataFrame:
    """Keep rows with a visit number, restating the salted join key so that Spark reuses the existing partitioning."""
    partition_key = F.expr(null_salted_key("visit_number", _VISIT_IDENTITY_COLUMNS))
    return screening.filter("visit_number IS NOT NULL").withColumn(
        "visit_number", partition_key
    )


def visit_screening(base: AuditBase) -> DataFrame:
    """Build the screening rows for ``base``. Pass a materialized base, as it is read several times."""
    answers = base.cohort_answers()
    return assemble_screening(
        base.cohort,
        answers,
        build_patient_history(base),
        find_skewed_visit_numbers(base.cohort, answers),
    )
