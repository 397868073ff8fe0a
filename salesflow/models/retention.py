"""Predict which customers will make a repeat purchase."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, expr, lit, when

from salesflow.models.logistic import fit_logistic
from salesflow.storage.scratch import stage

_FEATURES = {
    "log_days": "ln(purchase_days)",
    "log_recent_days": "log1p(recent_days)",
    "silent_quarters": "silence / 91",
    "tenure_quarters": "tenure / 91",
    # Expected purchase days since the last purchase, at the customer's historical frequency.
    "log_missed_days": "log1p(silence * (purchase_days - 1) / (tenure - silence + 30))",
}
_RECENT_SPAN_DAYS = 60


def score_repeat_purchases(
    sales: DataFrame, start_date: date, cutoff: date, end_date: date
) -> DataFrame:
    """Score each customer's probability of buying again from `cutoff` through `end_date`.

    The history runs from `start_date` to `cutoff` (exclusive). The model is trained entirely on
    that history, with the cutoff shifted back by one horizon. The output column `bought_again` is
    the actual outcome and does not affect the scores.
    """
    train_cutoff = cutoff - (end_date - cutoff + timedelta(days=1))
    if not start_date < train_cutoff < cutoff:
        raise ValueError(
            "the history must be longer than the horizon, which must not be empty"
        )
    sale_date = col("data_venda")
    purchase_dates = stage(
        sales.filter(
            col("cliente_id").isNotNull() & sale_date.between(start_date, end_date)
        )
        .select("cliente_id", "data_venda")
        .distinct()
    )
    train_df = _build_customer_features(
        purchase_dates.filter(sale_date < cutoff), train_cutoff
    )
    model = fit_logistic(train_df, list(_FEATURES), "bought_again")
    return _build_customer_features(purchase_dates, cutoff).select(
        "cliente_id",
        "last_purchase",
        "bought_again",
        model.probability().alias("score"),
    )


def _build_customer_features(purchase_dates: DataFrame, cutoff: date) -> DataFrame:
    """Build features from purchases before `cutoff`, and the label from those on or after it."""
    days_ago = datediff(lit(cutoff), "data_venda")
    is_history = days_ago > 0
    return (
        purchase_dates.groupBy("cliente_id")
        .agg(
            count_if(is_history).alias("purchase_days"),
            count_if(days_ago.between(1, _RECENT_SPAN_DAYS)).alias("recent_days"),
            F.max(when(is_history, col("data_venda"))).alias("last_purchase"),
            F.min(when(is_history, days_ago)).alias("silence"),
            F.max(days_ago).alias("tenure"),
            bool_or(~is_history).alias("bought_again"),
        )
        .filter("purchase_days > 0")
        .withColumns({name: expr(feature) for name, feature in _FEATURES.items()})
    )
