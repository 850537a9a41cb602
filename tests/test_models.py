"""Tests that compare the models with simple baselines on held-out visits."""

from itertools import product
from random import Random
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest

from caregauge import Site
from caregauge.audit.base import AuditBase
from caregauge.definitions import definition
from caregauge.models import queries, suggestions, topics, unscored
from caregauge.period import DEFAULT_PERIOD
from caregauge.questionnaire import PROBLEMS
from caregauge.sources.storage import materialize
from caregauge.sources.tallies import RowCounter
from tests.records import Records, at
from tests.support import database, create_df, collect_rows

CUTOFF = pd.Timestamp(queries.DEFAULT_CUTOFF)


def expected(folder: str, definition_name: str) -> pd.DataFrame:
    result = database(folder).sql(definition(definition_name))
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def mean_squared_error(y_true, y_pred) -> float:
    return float(np.mean((y_true - y_pred) ** 2))


def area_under_curve(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    concordant_pairs = (
        y_score.rank()[y_true == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * (len(y_true) - positives))


def test_unscored_model_beats_clinic_rate_baseline_and_is_persisted(
    spark, sample, tmp_path
):
    visits = expected(sample, "visit_summary").set_index("visit_id")
    train_visits = visits[visits.admit_ts < CUTOFF]
    test_visits = visits[visits.admit_ts >= CUTOFF].sort_index()
    unscored_rates = train_visits.score.isna().groupby(train_visits.location_id).mean()

    def predict(**options) -> pd.DataFrame:
        result_df = queries.unscored_visit_model(
            spark, sample, output=str(tmp_path), **options
        )
        return result_df.toArrow().to_pandas().set_index("visit_id").sort_index()

    predictions = predict()
    assert predictions.unscored.to_dict() == test_visits.score.isna().to_dict()
    baseline_mse = mean_squared_error(
        predictions.unscored, test_visits.location_id.map(unscored_rates)
    )
    assert (
        mean_squared_error(predictions.unscored, predictions.probability)
        < 0.97 * baseline_mse
    )
    pd.testing.assert_frame_equal(predict(reuse_model=True), predictions)


def test_features_do_not_leak_same_day_or_future_data(spark):
    schema = (
        "visit_id bigint, patient_id bigint, location_id bigint, provider_name string, care_level_code string, "
        "admit_ts timestamp_ntz, score int"
    )

    def build_features(*scores) -> list[tuple]:
        days = ("2015-01-01", "2015-02-01", "2015-02-01", "2015-06-01")
        visits_df = create_df(
            spark,
            schema,
            [
                (id, 1, 1, None, None, at(days[id]), score)
                for id, score in enumerate(scores)
            ],
        )
        return collect_rows(
            unscored.admission_features(visits_df, 45)
            .orderBy("visit_id")
            .select(*unscored.FEATURES)
        )

    assert build_features(5, None, None, None)[:3] == build_features(5, 1, 2, 3)[:3]
    assert [row[3] for row in build_features(5, None, None, None)] == [
        "first visit",
        "in force",
        "in force",
        "lapsed",
    ]


def test_high_score_model_ranks_as_well_as_problem_count_and_is_calibrated(
    spark, sample
):
    visits = expected(sample, "visit_summary").set_index("visit_id")
    labels = expected(sample, "visit_problems").groupby("visit_id").label.agg(frozenset)
    predictions = (
        queries.high_score_model(spark, sample)
        .toArrow()
        .to_pandas()
        .set_index("visit_id")
    )
    test_visits = visits[visits.admit_ts >= CUTOFF]
    answered = test_visits[
        test_visits.score.notna() | test_visits.index.isin(labels.index)
    ]
    assert predictions.problem_count.to_dict() == {
        id: len(labels.get(id, ())) for id in answered.index
    }
    assert (
        predictions.high.dropna().to_dict() == (answered.score.dropna() >= 5).to_dict()
    )
    assert predictions.groupby(labels, sort=False).probability.nunique().max() == 1

    scored = predictions.dropna()
    base_rate = (visits[visits.admit_ts < CUTOFF].score.dropna() >= 5).mean()
    baseline_auc = area_under_curve(scored.high, scored.problem_count)
    assert area_under_curve(scored.high, scored.probability) > baseline_auc - 0.01
    assert mean_squared_error(
        scored.high, scored.probability
    ) < 0.8 * mean_squared_error(scored.high, base_rate)


def test_profile_clusters_have_lower_inertia_than_grouping_by_main_category(
    spark, sample
):
    problems = expected(sample, "visit_problems")
    visit_counts = problems.groupby("patient_id").visit_id.nunique()
    vectors = pd.crosstab(problems.patient_id, problems.label).div(visit_counts, axis=0)

    def compute_centroid_distances(groups: pd.Series) -> pd.Series:
        return ((vectors - vectors.groupby(groups).transform("mean")) ** 2).sum(
            axis=1
        ) ** 0.5

    clusters = (
        queries.problem_profile_clusters(spark, sample)
        .toArrow()
        .to_pandas()
        .set_index("patient_id")
        .sort_index()
    )
    assert clusters.problem_visits.to_dict() == visit_counts.to_dict()
    assert set(clusters.cluster_id) == set(range(5))
    assert np.allclose(
        clusters.distance, compute_centroid_distances(clusters.cluster_id)
    )
    baseline_distances = compute_centroid_distances(
        pd.crosstab(problems.patient_id, problems.category).idxmax(axis=1)
    )
    assert (clusters.distance**2).sum() < (baseline_distances**2).sum()


def test_topics_recover_synthetic_theme_of_each_clinic(spark):
    # Synthetic comments: each has words from its clinic's theme, one word from a random theme, boilerplate and sometimes a name.
    rng = Random(4)
    themes = ("money", "sleep", "travel")
    vocabulary = {
        theme: [theme + letter for letter in ascii_lowercase] for theme in themes
    }

    def make_comment(theme: str) -> str:
        words = [
            *rng.sample(vocabulary[theme], 4),
            rng.choice(vocabulary[rng.choice(themes)]),
        ]
        return f"Patient reports {' and '.join(words)}" + (
            ", says Quorvex" if rng.random() < 0.08 else ""
        )

    comments = [
        *((theme, make_comment(theme)) for theme in themes * 200),
        (None, None),
        ("money", ""),
        ("money", "42"),
    ]
    result = topics.comment_topics(
        create_df(spark, "clinic string, comment_text string", comments), topics=3
    ).collect()
    for theme in themes:
        rows = [row for row in result if row.clinic == theme]
        top_topic = max(rows, key=lambda row: row.topic_share)
        assert sum(row.topic_share for row in rows) == pytest.approx(1)
        assert (
            top_topic.comments == 200
            and top_topic.topic_share > 0.8
            and top_topic.lift > 2
        )
        assert set(top_topic.top_terms.split(", ")) <= set(vocabulary[theme])


def test_topics_retain_dominant_themes_rare_words_non_latin_text_and_all_clinics(
    spark, tmp_path
):
    # Synthetic comments. Clinic B's contain 1,500 distinct words, each used once.
    rare_words = [
        "".join(letters) + "x" for letters in product(ascii_lowercase, repeat=3)
    ]
    comments_by_location = {
        1: ["severe pain and nausea after chemo"] * 400,
        2: [" ".join(rare_words[start : start + 5]) for start in range(0, 1500, 5)],
        4: ["WORRIED ABOUT THE RENT"] * 150 + ["睡眠 不好"] * 140,
        5: ["42", ""] * 5,
    }
    records = Records()
    for location, comments in comments_by_location.items():
        for comment in comments:
            records.document(
                records.visit(location, location_id=location), comment=comment
            )
    result = (
        queries.comment_topics(spark, records.write(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("clinic")
    )
    assert result.groupby("clinic").comments.sum().tolist() == [400, 300, 290, 10]
    assert result.top_terms["Clinic A"].startswith("chemo, nausea, pain, severe")
    assert sorted(terms.split(", ")[:2] for terms in result.top_terms["Clinic C"]) == [
        ["rent", "worried"],
        ["不好", "睡眠"],
    ]
    assert result[result.topic_id == topics.UNASSIGNED].index.tolist() == ["Clinic D"]


def test_topic_terms_exclude_placeholders_and_contact_names(spark, large_sample):
    result = queries.comment_topics(spark, large_sample).toArrow().to_pandas()
    terms = {term for top_terms in result.top_terms for term in top_terms.split(", ")}
    comments = expected(large_sample, "screening_comments").comment_text.dropna()
    contact_names = set(
        comments.str.extractall(r"Contact: (\w+), (\w+)").stack().str.lower()
    )
    ordinary_words = set(comments.str.findall(r"\b[a-z]+\b").explode())
    assert (
        len(contact_names) > 100
        and terms & {"null", "none", "note", *(contact_names - ordinary_words)} == set()
    )
    placeholder_count = (
        comments.str.strip()
        .str.lower()
        .isin(["none", "null", "see note", "no concerns today"])
        .sum()
    )
    assert (
        result[result.topic_id == topics.PLACEHOLDER].comments.sum()
        == placeholder_count
    )
    assert result.comments.sum() == len(comments)


def test_suggestions_generalize_to_held_out_visits_and_include_described_problems(
    spark, large_sample
):
    base = AuditBase.of(
        Site.from_folder(spark, large_sample), DEFAULT_PERIOD
    ).materialized()
    visits_df = materialize(suggestions.commented_visits(base), "visits")
    held_out_df = visits_df.where("month(admit_ts) > 9 AND problems <> 0")
    rules = suggestions.word_rules(visits_df.where("month(admit_ts) <= 9"))
    suggested = (
        suggestions.suggest_problems(held_out_df, rules)
        .where("probability IS NOT NULL")
        .collect()
    )

    bitmasks = dict(collect_rows(held_out_df.select("visit_id", "problems")))
    true_labels = pd.DataFrame(
        {problem.label: (pd.Series(bitmasks) & problem.bit) > 0 for problem in PROBLEMS}
    )
    precision = np.mean([true_labels.at[row.visit_id, row.label] for row in suggested])
    assert len({row.visit_id for row in suggested}) > 0.6 * len(true_labels)
    assert (
        precision > 1.75 * true_labels.mean()[[row.label for row in suggested]].mean()
    )
    assert precision == pytest.approx(
        np.mean([row.probability for row in suggested]), abs=0.05
    )

    label_by_word = {
        "queasiness": "nausea",
        "numb": "tingling in hands/feet",
        "faith": "spiritual/religious concerns",
    }
    suggested_for_unlabeled = (
        suggestions.suggest_problems(
            visits_df.where("problems = 0"), suggestions.word_rules(visits_df)
        )
        .dropna()
        .collect()
    )
    for word, label in label_by_word.items():
        assert label in {
            row.label for row in suggested_for_unlabeled if word in row.evidence
        }


def test_rare_described_problem_ranks_above_common_co_occurring_problems(
    spark, tmp_path
):
    records = Records()
    # Synthetic comments in which a single keyword predicts the problem.
    for patient_id in range(40):
        answers = dict(
            physical=["fatigue", "pain"],
            emotional="worry",
            practical="housing" if patient_id % 4 else None,
        )
        records.document(
            records.visit(patient_id), comment="Talked about the rent.", **answers
        )
        for problems in (
            ["fatigue", "pain"],
            ["fatigue", "sleep"],
            ["pain"],
            ["eating"],
        ):
            records.document(
                records.visit(patient_id),
                comment="Talked.",
                physical=problems,
                emotional=["worry"] * (len(problems) - 1),
            )
    keyword_visit = records.visit(1)
    label_mention_visit = records.visit(2)
    unmatched_visit = records.visit(3)
    records.document(
        keyword_visit,
        comment="filler " * 3000 + "Behind with the RENT.",
        practical="other",
    )
    records.document(label_mention_visit, comment="Feet keep tingling.")
    records.document(unmatched_visit, comment=["Talked about the weather.", "", None])
    top_suggestions_df = queries.comment_problem_suggestions(
        spark, records.write(tmp_path)
    ).where("nvl(suggestion_rank, 1) = 1")
    assert sorted(
        collect_rows(top_suggestions_df.select("visit_id", "label", "evidence"))
    ) == [
        (keyword_visit["visit_id"], "housing", "rent"),
        (
            label_mention_visit["visit_id"],
            "tingling in hands/feet",
            "tingling in hands/feet",
        ),
        (unmatched_visit["visit_id"], None, None),
    ]


@pytest.mark.parametrize(
    "query, rows",
    [
        (queries.unscored_visit_model, 1),
        (queries.high_score_model, 1),
        (queries.problem_profile_clusters, 1),
        (queries.comment_topics, 1),
    ],
)
def test_models_handle_single_visit_with_insufficient_training_data(
    spark, tmp_path, query, rows
):
    records = Records()
    visit = records.visit(
        1, "2015-12-01 09:00", provider_name=None, care_level_code=None
    )
    records.document(visit, score="6", physical="pain", comment="hurts")
    # Models must also work in a session that has observed metrics, which is the case after any audit has run.
    RowCounter(rows="true").of(spark.range(1)).collect()
    result = collect_rows(query(spark, records.write(tmp_path)))
    assert len(result) == rows
    assert not any(pd.isna(value) for row in result for value in row)
