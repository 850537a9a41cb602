"""Suggest checklist problems based on the words in a comment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.audit.base import AuditBase
from caregauge.functions.problem_sets import map_problems, problem_field
from caregauge.functions.words import extract_content_words
from caregauge.questionnaire import COMMENT, PROBLEMS
from caregauge.sources.storage import materialize

COMMENTED_VISIT_COLUMNS = ("visit_id", "mrn", "visit_number", "admit_ts")
# Pseudo-count that smooths a word's probabilities towards each problem's base rate.
PRIOR_COUNT = 10
# Rule thresholds: word-problem co-occurrences, standard errors above the base rate, and lift over the base rate.
MIN_TICKS = 5
MIN_STANDARD_ERRORS = 3
MIN_LIFT = 1.25
# Log-odds weight given when a comment contains the words of a problem's label.
LABEL_MATCH_WEIGHT = 4.0


def commented_visits(base: AuditBase) -> DataFrame:
    """Return the ``words`` of each distinct comment per cohort visit, with that visit's ``problems`` bitmask."""
    visit_problems = (
        base.answers.filter("problems <> 0")
        .groupBy("visit_id")
        .agg(F.expr("bit_or(problems) AS problems"))
    )
    comments = (
        base.cohort_answers()
        .filter(f"item = '{COMMENT}' AND value <> ''")
        .select(*COMMENTED_VISIT_COLUMNS, "value")
    )
    return (
        comments.distinct()
        .join(visit_problems, "visit_id", "left")
        .select(
            *COMMENTED_VISIT_COLUMNS,
            extract_content_words("value").alias("words"),
            F.expr("coalesce(problems, 0) AS problems"),
        )
    )


def word_rules(visits: DataFrame) -> DataFrame:
    """Learn word-to-problem association rules from the ``commented_visits`` that have a checked problem.

    Each rule has a ``word``, a problem's bit ``position``, its ``probability`` given the word, and a ``weight``,
    the log odds ratio against its base rate. Uninformative words raise no problem's probability and get no rule.
    """
    count_aggs = (
        F.expr("count(*) AS uses"),
        map_problems("sum({ticked})").alias("ticks"),
    )
    examples = visits.filter("problems <> 0")
    totals = examples.agg(*count_aggs).first()
    base_rates = ", ".join(
        f"{((count or 0) + 1) / (totals.uses + 2)}D" for count in totals.ticks
    )
    return (
        examples.selectExpr("problems", "explode(words) AS word")
        .groupBy("word")
        .agg(*count_aggs)
        .selectExpr("word", "uses", "posexplode(ticks) AS (position, ticked)")
        .withColumn("usual", F.expr(f"array({base_rates})[position]"))
        .withColumn(
            "probability",
            F.expr(f"(ticked + {PRIOR_COUNT} * usual) / (uses + {PRIOR_COUNT})"),
        )
        .filter(f"ticked >= {MIN_TICKS}")
        .filter(
            f"ticked - uses * usual >= {MIN_STANDARD_ERRORS} * sqrt(uses * usual * (1 - usual))"
        )
        .filter(f"probability >= {MIN_LIFT} * usual")
        .selectExpr(
            "word",
            "position",
            "probability",
            "ln(probability / usual * (1 - usual) / (1 - probability)) AS weight",
        )
    )


def _match_problem_labels(visits: DataFrame) -> DataFrame:
    """Emit a match for each problem whose label keywords all appear in a comment. A slash separates alternatives."""
    match_exprs = []
    for problem in PROBLEMS:
        keywords = [
            word.split("/")
            for word in problem.label.split()
            if word not in ("in", "of", "to", "with", "have")
        ]
        condition = " AND ".join(
            f"arrays_overlap(words, array({', '.join(map(repr, choices))}))"
            for choices in keywords
        )
        match_exprs.append(f"if({condition}, {problem.position}, NULL)")
    matches = visits.selectExpr(
        *COMMENTED_VISIT_COLUMNS,
        f"explode(array_compact(array({', '.join(match_exprs)}))) AS position",
    )
    return matches.withColumns(
        {
            "word": problem_field("label", "position"),
            "weight": F.lit(LABEL_MATCH_WEIGHT),
        }
    )


def suggest_problems(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Rank the problems matched by each visit's comments by ``score``. Visits with no match get one row of nulls.

    Weights are relative to a problem's baseline odds, so a rare problem that the text describes outranks common
    ones that merely co-occur with it. Weights are summed from strongest to weakest with a decay factor of 0.5,
    since the words of a phrase aren't independent. ``probability`` is the maximum over the matching ``word_rules``.
    """
    words = visits.selectExpr(*COMMENTED_VISIT_COLUMNS, "explode(words) AS word")
    matches = words.join(materialize(rules, "word-rules"), "word").unionByName(
        _match_problem_labels(visits), allowMissingColumns=True
    )
    candidates = matches.groupBy("visit_id", "position").agg(
        F.expr("sort_array(collect_set((weight, word)), false) AS votes"),
        F.expr("max(probability) AS probability"),
    )
    score = F.expr(
        "aggregate(reverse(votes.weight), 0D, (weaker, weight) -> weight + weaker / 2)"
    )
    rank = F.row_number().over(
        Window.partitionBy("visit_id").orderBy(F.desc("score"), "position")
    )
    suggestions = candidates.withColumn("score", score).select(
        "visit_id",
        rank.alias("suggestion_rank"),
        *(
            problem_field(field, "position").alias(field)
            for field in ("label", "category")
        ),
        "score",
        "probability",
        F.expr("array_join(array_distinct(votes.word), ', ') AS evidence"),
    )
    return (
        visits.select(*COMMENTED_VISIT_COLUMNS)
        .distinct()
        .join(suggestions, "visit_id", "left")
    )
