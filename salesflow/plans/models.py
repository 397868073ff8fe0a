"""Model queries, trained on Q1-Q3 2024 with Q4 held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesflow.functions.money import cast_decimals_to_double
from salesflow.models.forecast import forecast_revenue
from salesflow.models.recommendations import recommend_products
from salesflow.models.retention import score_repeat_purchases
from salesflow.models.seasonality import detect_seasonal_anomalies
from salesflow.models.segments import segment_customers
from salesflow.models.typing_errors import score_typing_errors
from salesflow.sources.tables import read_ledger, read_table

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 12, 31)
CUTOFF = date(2024, 10, 1)


def sale_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sale by the likelihood that its amount was mistyped."""
    reviews_df = read_table(spark, data_dir, "vendas_reviews")
    return score_typing_errors(
        read_ledger(spark, data_dir), reviews_df, train_before=CUTOFF
    )


def product_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual October revenue for each product."""
    return cast_decimals_to_double(
        forecast_revenue(read_ledger(spark, data_dir), FIRST_DAY, CUTOFF)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the year's customers into five segments by recency, frequency and revenue (RFM)."""
    return cast_decimals_to_double(
        segment_customers(read_ledger(spark, data_dir), FIRST_DAY, LAST_DAY)
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's Q4 repeat purchase probability and the actual outcome."""
    return score_repeat_purchases(
        read_ledger(spark, data_dir), FIRST_DAY, CUTOFF, LAST_DAY
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products that each customer has not bought yet."""
    return recommend_products(read_ledger(spark, data_dir), before=CUTOFF)


def seasonal_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily product revenue after adjusting for weekday and seasonality."""
    return cast_decimals_to_double(
        detect_seasonal_anomalies(read_ledger(spark, data_dir))
    )
