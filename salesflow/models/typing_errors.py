"""Score sales by the probability that their amount was mistyped."""

from datetime import date
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    to_date,
    when,
)

from salesflow.models.logistic import fit_logistic
from salesflow.operators.joins import lookup_join
from salesflow.storage.scratch import stage


def score_typing_errors(
    sales: DataFrame, reviews: DataFrame, train_before: date
) -> DataFrame:
    """Return `label_set`, the `is_error` label and a `score` from 0 to 1 for each sale ID.

    The model is trained on reviews dated before `train_before` (label_set "train"). Later reviews
    ("test") are held out for evaluation. A sale with multiple versions gets their maximum score.
    """
    features = _features()
    price_stats = stage(_product_price_stats(sales))

    def with_features(df: DataFrame) -> DataFrame:
        return lookup_join(df, price_stats, ["produto_id"]).withColumns(features)

    is_training = to_date("reviewed_at") < train_before
    labeled_sales = lookup_join(
        sales, reviews.filter(is_training), ["venda_id"], "inner"
    )
    # Deduplicate so that a resent sale counts as a single training example.
    train_df = stage(
        labeled_sales.select("venda_id", "produto_id", "valor", "is_error").distinct()
    )
    model = fit_logistic(with_features(train_df), list(features), "is_error")

    scores = (
        with_features(sales.filter(col("venda_id").isNotNull()))
        .groupBy("venda_id")
        .agg(F.max(model.probability()).alias("score"))
    )
    label_set = (
        when(is_training, "train").when(~is_training, "test").otherwise("unreviewed")
    )
    return scores.join(reviews, "venda_id", "left").select(
        "venda_id", label_set.alias("label_set"), "is_error", "score"
    )


def _log_amount() -> Column:
    return F.log(F.abs(col("valor").cast("double")))


def _product_price_stats(sales: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of log amounts per product.

    Values are summed as whole thousandths to keep the result deterministic.
    """
    thousandths = rint(_log_amount() * 1000)
    mean = avg(thousandths) / 1e3
    mean_square = avg(rint(thousandths**2 / 1000)) / 1e3
    return sales.groupBy("produto_id").agg(
        mean.alias("usual"),
        sqrt(greatest(mean_square - mean**2, lit(0.0))).alias("spread"),
    )


def _features() -> dict[str, Column]:
    """Build the feature expressions for detecting a misplaced decimal point.

    Such an error makes an amount 10 or 100 times its typical value and leaves trailing zeros.
    """
    log_deviation = _log_amount() - col("usual")
    cents = (col("valor") * 100).cast("bigint")
    ends_in_zero = (cents % 10 == 0).cast("double")
    near_tenfold = exp(-((least(log_deviation, lit(log(10))) - log(10)) ** 2))
    features = {
        "excess": log_deviation,
        "excess_in_spreads": asinh(log_deviation / (col("spread") + 0.1)),
        "near_tenfold": when(log_deviation.isNotNull(), near_tenfold),
        "ends_in_zero": ends_in_zero,
        "ends_in_two_zeros": (cents % 100 == 0).cast("double"),
        "excess_with_zero": log_deviation * ends_in_zero,
    }
    return {name: coalesce(feature, lit(0.0)) for name, feature in features.items()}
