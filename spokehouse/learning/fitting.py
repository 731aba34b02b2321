"""Shared feature encoding, model persistence and evaluation for the supervised models.

Examples with identical features are aggregated into one weighted row before fitting. This is
equivalent for a linear model, and the solver iterates over a table that does not grow with the
number of rides.

Each job writes two outputs to `output_dir`: `model`, loadable with `PipelineModel.load`, and the
`quality` metrics table. Saved models are never overwritten, so use a new directory for each run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import overwrite_table

# Categorical features are hashed, so dirty or unseen values need no index and cannot break scoring.
CATEGORY_BUCKETS = 512

# L2 regularization strength, expressed as a number of examples. It prevents overfitting to rare
# categories and has little effect on common ones.
PRIOR_EXAMPLES = 2


@dataclass(frozen=True)
class FeatureColumns:
    """Model input columns. Numeric ones must be finite; categorical ones are nullable strings."""

    numbers: Sequence[str]
    categories: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.categories]


def fit_regression(
    examples: DataFrame, features: FeatureColumns, output_dir: str
) -> PipelineModel:
    """Fit and save a linear regression model that predicts `label`."""
    return _fit(examples, features, "gaussian", output_dir)


def fit_classifier(
    examples: DataFrame, features: FeatureColumns, output_dir: str
) -> PipelineModel:
    """Fit and save a logistic regression model that predicts a binary (0 or 1) `label`."""
    return _fit(examples, features, "binomial", output_dir)


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col` with the predicted value, or the positive-class probability."""
    return model.transform(df).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def report_classifier(
    scored: DataFrame, label_col: str, probability_col: str, output_dir: str
) -> None:
    """Write ROC AUC and calibration metrics for held-out examples with boolean labels."""
    predictions = scored.select(
        F.col(label_col).cast("double").alias("label"), probability_col
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, numBins=0
    ).evaluate(predictions)
    metrics = predictions.agg(
        F.count("*").alias("examples"),
        F.avg("label").alias("observed_share"),
        F.avg(probability_col).alias("mean_probability"),
        F.when(F.min("label") < F.max("label"), auc).alias("roc_area"),
    )
    overwrite_table(metrics, f"{output_dir}/quality")


def _fit(
    examples: DataFrame, features: FeatureColumns, family: str, output_dir: str
) -> PipelineModel:
    aggs = F.avg("label").alias("label"), F.count("*").alias("weight")
    weighted = materialize(examples.groupBy(*features.columns).agg(*aggs))
    num_examples, min_label, max_label = weighted.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        # Fall back to a constant prediction if there are no examples or all labels are equal.
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {min_label or 0}D AS prediction FROM __THIS__"
            )
        ]
    else:
        hasher = FeatureHasher(
            inputCols=list(features.categories),
            outputCol="hashed",
            numFeatures=CATEGORY_BUCKETS,
        )
        assembler = VectorAssembler(
            inputCols=[*features.numbers, "hashed"], outputCol="features"
        )
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=PRIOR_EXAMPLES / num_examples
        )
        stages = [hasher, assembler, estimator]
    model = Pipeline(stages=stages).fit(weighted)
    model.save(f"{output_dir}/model")
    return model
