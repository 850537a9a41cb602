"""Save and load fitted models so that later batches of a corpus use the same clusters, axes or languages.

A model is stored as a Parquet table with one row per centroid, axis or classifier, plus a JSON metadata file, so
loading it never executes code from the folder. Model size is bounded by the fitting operator, not the corpus size.
"""

from collections.abc import Mapping
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from caregauge.llm.centroids import Centroids
from caregauge.llm.languages import Family, LanguageModel
from caregauge.llm.vectors import as_arrays, as_matrix
from caregauge.llm.whitening import Whitening
from caregauge.sources import files
from caregauge.sources.editions import current_snapshot, next_edition
from caregauge.sources.storage import write_table

type Model = Centroids | Whitening | LanguageModel

_METADATA_FILE = "_model.json"


def _serialize_model(model: Model) -> tuple[np.ndarray, dict]:
    match model:
        case Centroids(points, steps_per_unit):
            return points, {"kind": "centroids", "steps_per_unit": steps_per_unit}
        case Whitening(count, mean, axes, variances, total_variance):
            variance_stats = {
                "variances": variances.tolist(),
                "total_variance": total_variance,
            }
            return (
                axes,
                {"kind": "whitening", "count": count, "mean": mean.tolist()}
                | variance_stats,
            )
        case LanguageModel(families, family_weights):
            family_languages = {family.name: family.languages for family in families}
            return np.vstack(
                [family_weights, *(family.duels for family in families)]
            ), {"kind": "languages", "families": family_languages}
    raise TypeError(f"a {type(model).__name__} is not a model that can be kept")


def _deserialize_model(matrix: np.ndarray, metadata: Mapping) -> Model:
    match metadata:
        case {"kind": "centroids", "steps_per_unit": steps_per_unit}:
            return Centroids(matrix, steps_per_unit)
        case {
            "kind": "whitening",
            "count": count,
            "mean": mean,
            "variances": variances,
            "total_variance": total_variance,
        }:
            return Whitening(
                count, np.array(mean), matrix, np.array(variances), total_variance
            )
        case {"kind": "languages", "families": family_languages}:
            classifier_counts = [
                len(family_languages),
                *(comb(len(languages), 2) for languages in family_languages.values()),
            ]
            family_weights, *pairwise_weights = np.split(
                matrix, np.cumsum(classifier_counts)[:-1]
            )
            return LanguageModel(
                tuple(
                    map(
                        Family,
                        family_languages,
                        map(tuple, family_languages.values()),
                        pairwise_weights,
                    )
                ),
                family_weights,
            )
    raise ValueError(f"a model of the kind {metadata.get('kind')} can't be read")


def keep_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Atomically save ``model`` as the current snapshot. An interrupted write leaves the previous model in place."""
    matrix, metadata = _serialize_model(model)
    model_df = spark.createDataFrame(
        pa.table({"number": np.arange(len(matrix)), "entries": as_arrays(matrix)})
    )
    with next_edition(spark, model_dir) as snapshot_dir:
        write_table(model_df, f"{snapshot_dir}/model")
        files.write_note(
            spark,
            f"{snapshot_dir}/model",
            _METADATA_FILE,
            metadata | {"width": matrix.shape[1]},
        )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the latest model saved in ``model_dir``. It reproduces the fitted model's results exactly."""
    table_path = f"{current_snapshot(spark, model_dir)}/model"
    if not (metadata := files.read_metadata(spark, table_path, _METADATA_FILE)):
        raise FileNotFoundError(f"{model_dir} holds no model")
    entries = (
        spark.read.parquet(table_path)
        .toArrow()
        .sort_by("number")["entries"]
        .combine_chunks()
    )
    return _deserialize_model(as_matrix(entries, metadata["width"]), metadata)
