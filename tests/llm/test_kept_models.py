"""Tests for persisted models that are fitted on one part of a corpus and applied to another."""

import math

import numpy as np
import pytest

from caregauge.llm import cli, kept_models, queries
from caregauge.llm.centroids import Centroids, cluster_vectors
from caregauge.llm.kept_models import keep_model, load_model
from caregauge.llm.languages import LanguageModel
from caregauge.llm.whitening import Whitening
from tests.llm.corpora import records, table

SCHEMA = "vec_id long, embedding array<double>"


def test_assigns_new_vectors_to_nearest_saved_centroid_using_saved_quantisation(
    spark, tmp_path
):
    train_vectors, new_vectors = np.random.default_rng(0).normal(size=(2, 200, 3))
    clustering = cluster_vectors(
        table(spark, SCHEMA, list(enumerate(train_vectors.tolist()))),
        5,
        3,
        rounds=1,
        steps_per_unit=4,
    )
    keep_model(spark, clustering.model, str(tmp_path))
    assigned_df = load_model(spark, str(tmp_path)).apply(
        table(spark, SCHEMA, list(enumerate(new_vectors.tolist())))
    )
    squared_distances = (
        (np.floor(new_vectors * 4)[:, None] - clustering.centroids) ** 2
    ).sum(axis=2)
    assert sorted(map(tuple, assigned_df.collect())) == list(
        zip(range(200), squared_distances.argmin(axis=1), squared_distances.min(axis=1))
    )


def test_assignment_handles_edge_case_vectors_consistently_with_clustering(spark):
    tied_row = (1, [1.0, 0.0])
    invalid_vectors = [None, [], [1.0], [None, 0.0], [math.nan, 0.0], [math.inf, 0.0]]
    vectors_df = table(
        spark,
        SCHEMA,
        [tied_row, tied_row, (None, [3.0, 0.0]), *enumerate(invalid_vectors, 2)],
    )
    centroids = Centroids(np.array([[0, 0], [2, 0]]), 1)
    assigned_df = centroids.apply(vectors_df.selectExpr("*", "'mine' AS cluster"))
    assert sorted(map(tuple, assigned_df.collect()), key=repr) == [
        (1, 0, 1),
        (1, 0, 1),
        (None, 1, 1),
    ]
    assert centroids.apply(vectors_df.limit(0)).collect() == []
    assert Centroids(np.zeros((0, 2), int), 1).apply(vectors_df).collect() == []


@pytest.mark.parametrize(
    "job, columns",
    [
        ("whitened_embeddings", ["vec_id", "whitened"]),
        ("document_languages", ["doc_id", "lang_pred", "score"]),
    ],
)
def test_saved_model_reproduces_job_output(
    spark, small_sample, tmp_path, monkeypatch, job, columns
):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    path_args = ["--data", small_sample, "--output", str(tmp_path)]
    cli.main([job, *path_args, "--keep-model", f"{tmp_path}/model"])
    cli.main(["model_results", *path_args, "--model", f"{tmp_path}/model"])
    expected, actual = (
        records(
            spark.read.parquet(f"{tmp_path}/{name}")
            .select(*columns)
            .orderBy(columns[0])
        )
        for name in (job, "model_results")
    )
    assert expected and actual == expected


def test_saves_and_loads_models_fitted_on_empty_tables(spark, tmp_path):
    keep_model(
        spark,
        Whitening(0, np.zeros(3), np.zeros((0, 3)), np.zeros(0), 0.0),
        str(tmp_path),
    )
    assert load_model(spark, str(tmp_path)).axes.shape == (0, 3)
    keep_model(spark, LanguageModel((), np.zeros((0, 9), np.float32)), str(tmp_path))
    assert load_model(spark, str(tmp_path)).predict(["words"])[
        "lang_pred"
    ].tolist() == ["und"]


def test_interrupted_save_preserves_previous_model(
    spark, small_sample, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.raises(FileNotFoundError):
        queries.model_results(spark, small_sample, str(tmp_path))
    keep_model(spark, Centroids(np.array([[1, 2]]), 1), str(tmp_path))
    monkeypatch.setattr(kept_models.files, "write_note", raise_interrupted)
    with pytest.raises(InterruptedError):
        keep_model(spark, Centroids(np.array([[3, 4]]), 1), str(tmp_path))
    assert load_model(spark, str(tmp_path)).points.tolist() == [[1, 2]]
