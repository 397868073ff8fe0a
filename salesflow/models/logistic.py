"""Logistic regression with predictions exposed as a native column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit

from salesflow.storage.scratch import cached

# Round weights to mask floating-point differences caused by the order of task aggregation.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, reg_param: float = 1e-3
) -> LogisticModel:
    """Fit a ridge logistic regression on non-null numeric features and a boolean label.

    Iteratively reweighted least squares converges in under a dozen passes for a few features.
    Unless both classes are present, return an intercept-only model of the smoothed base rate.
    """
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    with cached(
        vectors.select("features", col(label).cast("double").alias("label"))
    ) as train_df:
        positives, total = train_df.agg(count_if(col("label") == 1), count("*")).first()
        if positives in (0, total):
            return LogisticModel(log((positives + 1) / (total - positives + 1)), {})
        model = GeneralizedLinearRegression(family="binomial", regParam=reg_param).fit(
            train_df
        )
    weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    return LogisticModel(
        round(model.intercept, _WEIGHT_DECIMALS), dict(zip(features, weights))
    )
