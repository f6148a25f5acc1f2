"""Score domain risk using lexical features that separate generated names from human-chosen ones."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.network import canonical_domain, label_count, zone
from feedlake.operators.reputation import HARMFUL_SCORE_THRESHOLD
from feedlake.runtime.workspace import materialize

# Each pattern yields a feature: its match count in the domain's first label over the label length.
_PATTERNS = {
    "digits": "[0-9]",
    "vowels": "[aeiou]",
    "hyphens": "-",
    "rare_letters": "[jqwxyz]",
    "digit_then_letter": "[0-9](?=[a-z])",
    "consonant_runs": "[a-z0-9&&[^aeiou]](?=[a-z0-9&&[^aeiou]]{2})",
    "syllables": "[a-z&&[^aeiou]][aeiou]",
}


def _with_features(domains: DataFrame) -> DataFrame:
    first_label = F.substring_index("name", ".", 1)
    length = F.greatest(F.length(first_label), F.lit(1))
    ratios = (
        F.regexp_count(first_label, F.lit(p)) / length for p in _PATTERNS.values()
    )
    return domains.withColumn(
        "features", array_to_vector(F.array(F.ln(length), *ratios))
    )


def build_labeled_zones(ratings: DataFrame) -> DataFrame:
    """Return each scored two-label domain `name` with its `harmful` and `held_out` flags.

    A quarter of the names form the holdout set, selected by hash to keep the split stable.
    """
    return (
        ratings.select(canonical_domain("suffix").alias("name"), "score")
        .filter((label_count("name") == 2) & F.col("score").isNotNull())
        .groupBy("name")
        .agg((F.min("score") < HARMFUL_SCORE_THRESHOLD).alias("harmful"))
        .withColumn("held_out", F.sha2("name", 256) < "4")
    )


def extract_queried_zones(messages: DataFrame) -> DataFrame:
    """Return the distinct zones, as `name`, of queried domains with at least two labels."""
    zones = messages.select(zone(canonical_domain("domain")).alias("name"))
    return zones.distinct().filter(F.col("name").contains("."))


def train_risk_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression to `examples(name, harmful)` and save it at `path`.

    One example with an empty name is added per class as a neutral prior, so a model can be fitted
    even when the ratings are empty or contain only one class.
    """
    neutral_df = examples.sparkSession.sql(
        "VALUES ('', true), ('', false) AS neutral(name, harmful)"
    )
    features_df = _with_features(
        examples.select("name", "harmful").unionByName(neutral_df)
    )
    train_df = features_df.select(
        "features", F.col("harmful").cast("int").alias("label")
    )
    # With so few features, Newton's method takes a few passes where gradient descent takes dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=0.01
    )
    regression.setPredictionCol("risk").fit(materialize(train_df)).save(path)


def score_risk(domains: DataFrame, path: str) -> DataFrame:
    """Add a `risk` score from 0 to 1 for each `name`, using the model saved at `path`."""
    predictions = GeneralizedLinearRegressionModel.load(path).transform(
        _with_features(domains)
    )
    return predictions.drop("features")
