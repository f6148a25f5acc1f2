"""Text classification with complement naive Bayes.

Training is a single deterministic aggregation over the history, so it scales with the cluster and
is reproducible. The complement variant reduces bias toward majority classes on imbalanced data
(Rennie et al., "Tackling the poor assumptions of naive Bayes text classifiers", 2003).
"""

import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import evaluate_once
from feedlake.functions.text import words
from feedlake.runtime.sizes import default_parallelism
from feedlake.runtime.workspace import materialize
from feedlake.storage.tables import VersionedTable

#: Default number of hashed word features. The model stores one weight per label and feature.
NUM_HASH_FEATURES = 2**16

_RANKING_SCHEMA = "array<struct<label: string, probability: double>>"


class TextClassifier:
    """Classifier over the text columns `fields`, saved under `path`. Has no labels until trained."""

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[str]):
        self._path = path
        self._fields = fields
        self._manifest = VersionedTable(
            spark, f"{path}/manifest", "labels array<string>, folder string"
        )

    def train(
        self, examples: DataFrame, label_col: str, n_features: int = NUM_HASH_FEATURES
    ) -> None:
        """Fit and save a model that predicts `label_col` from `n_features` hashed word features.

        Does nothing if a model already exists, so a resumed job keeps using its original model.
        """
        if self._manifest.has_version(1):
            return
        labeled_df = materialize(
            examples.select(label_col, *self._fields).dropna(subset=label_col)
        )
        labels = sorted(
            row[0] for row in labeled_df.select(label_col).distinct().collect()
        )
        if not labels:
            return
        label_idx = F.array_position(F.lit(labels), F.col(label_col)) - 1
        features_df = self._with_features(labeled_df, n_features)
        train_df = features_df.select("features", label_idx.alias("label"))
        # Each task emits a full set of counts, so coalesce to at most one partition per core.
        model = NaiveBayes(modelType="complement").fit(
            train_df.coalesce(default_parallelism(train_df))
        )
        # Write the manifest last so that a partially saved model is never loaded.
        model_dir = f"model-{uuid.uuid4().hex}"
        model.save(f"{self._path}/{model_dir}")
        entry = {"labels": F.lit(labels), "folder": F.lit(model_dir)}
        single_row_df = examples.sparkSession.range(1, numPartitions=1)
        self._manifest.append(single_row_df.withColumns(entry).drop("id"), version=1)

    def rank(self, df: DataFrame) -> DataFrame:
        """Add a `ranking` column listing each `label` with its `probability`, most likely first."""
        if not self._manifest.has_version(1):
            return df.withColumn("ranking", F.array().cast(_RANKING_SCHEMA))
        labels, model = self._saved
        candidates = F.arrays_zip(F.lit(labels), vector_to_array("probability")).cast(
            _RANKING_SCHEMA
        )
        # Sort by log score, since the probabilities of unlikely labels can underflow to zero.
        log_scores = vector_to_array("rawPrediction").alias("log_score")
        ranking = F.sort_array(
            F.arrays_zip(log_scores, candidates.alias("candidate")), asc=False
        )
        predictions = model.transform(self._with_features(df, model.numFeatures))
        return predictions.select(
            *df.columns, evaluate_once(ranking["candidate"]).alias("ranking")
        )

    @cached_property
    def _saved(self) -> tuple[list[str], NaiveBayesModel]:
        entry = self._manifest.read().first()
        return entry.labels, NaiveBayesModel.load(f"{self._path}/{entry.folder}")

    def _with_features(self, df: DataFrame, n_features: int) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=n_features, binary=True
        )
        text = F.lower(F.concat_ws(" ", *self._fields))
        return hashing_tf.transform(df.withColumn("words", words(text)))
