"""Linear and logistic regression models, trained with MLlib and applied as plain column expressions."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.filesystem import Folder

# Distributed floating-point sums vary slightly between runs. Weights are rounded to this many decimal places to keep
# predictions reproducible.
_WEIGHT_DECIMALS = 6
_RIDGE = 1e-3


@dataclass(frozen=True)
class LinearScorer:
    """A trained model with weights keyed by feature column. Predicts a probability if `logistic` is true."""

    intercept: float
    weights: dict[str, float]
    logistic: bool

    def prediction(self) -> Column:
        linear_predictor = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-linear_predictor)) if self.logistic else linear_predictor

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version in the model folder at `path`."""
        folder = Folder(spark, path)
        version = (
            max(
                (
                    int(name.removesuffix(".json"))
                    for name in _list_saved_models(folder)
                ),
                default=0,
            )
            + 1
        )
        folder.publish_text(f"{version:06d}.json", json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearScorer":
        folder = Folder(spark, path)
        model_files = _list_saved_models(folder)
        if not model_files:
            raise FileNotFoundError(f"no model has been saved at {path}")
        return cls(**json.loads(folder.read_text(model_files[-1])))


def _list_saved_models(folder: Folder) -> list[str]:
    return [name for name in folder.children() if name.endswith(".json")]


def train(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, logistic: bool = False
) -> LinearScorer:
    """Fit a lightly regularised model. Features must be non-null and should be scaled so that 0 is a typical value.

    Two synthetic examples with all-zero features and opposite labels act as a prior. Their effect on real data is
    negligible, but they keep the fit defined when the input is empty or has only one distinct label.
    """
    prior_label = F.col("id") if logistic else 2 * F.col("id") - 1
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(feature_cols)), prior_label
    )
    observed_df = df.select(
        F.array(*feature_cols).cast("array<double>"), F.col(label_col).cast("double")
    )
    training_df = (
        observed_df.union(prior_df)
        .toDF("features", "label")
        .withColumn("features", array_to_vector("features"))
    )
    estimator = (
        LogisticRegression(family="binomial")
        if logistic
        else LinearRegression(solver="normal")
    )
    model = estimator.setRegParam(_RIDGE).fit(training_df)
    weights = dict(
        zip(feature_cols, model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist())
    )
    return LinearScorer(round(model.intercept, _WEIGHT_DECIMALS), weights, logistic)


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve (AUC), or None unless both classes are present."""
    if df.select(label_col).distinct().count() < 2:
        return None
    labelled_df = df.select(
        probability_col, F.col(label_col).cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        labelled_df
    )
