"""Detect anomalies in daily product revenue after adjusting for weekday and seasonal effects.

Each product is scored on every business day (a day with any sales) from its first sale onward.
Expected revenue is the product's level in its other months, times a global seasonal factor, times
a product weekday factor that is shrunk toward the global one. Product-specific seasonality applies
only when nearly a whole month of sales shifts together. Implausibly long sales gaps are excluded
from all estimates, so an outage of any length is scored against the baseline instead of being
absorbed into it.

Revenue is normalised by the product's median ticket size, and residuals are computed on a square
root scale, which stabilises count variance across sales volumes. After the first aggregation,
each product has at most one row per calendar day. Days without sales are filled in only after the
last shuffle, with the partition count sized by the number of product-days.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    median,
    nullifzero,
    percentile,
    row_number,
    sequence,
    signum,
    sqrt,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from salesflow.functions.dates import truncate_to_month
from salesflow.storage.scratch import release, stage, stage_and_measure

# Minimum length in days and minimum surprisal for a sales gap to be excluded from the estimates.
_SILENT_DAYS, _SILENT_SURPRISE = 7, 6
# When fitting, cap each day at this multiple of its typical volume to limit data entry outliers.
_MAX_USUAL = 10
# Prior weights for the global weekday pattern (in sales) and the Poisson variance (in days).
_SHARED_SALES, _PRIOR_DAYS = 10, 3
# Weight of a month in its own baseline level. Only matters for products with no other months.
_OWN_MONTH = 0.01
# Product-specific seasonality: minimum days, maximum outlier days, and threshold in deviations.
_SEASON_DAYS = 10
_DISSENTING_DAYS = 2
_DISSENT = 2.5
# Offset and resulting variance of the square root transform for counts (Anscombe, 1948).
_ROOT_OFFSET, _COUNT_VARIANCE = 3 / 8, 1 / 4
# Noise floor as a fraction of a product's revenue, applied even to very stable products.
_MIN_RELATIVE_NOISE = 0.05
# Target number of product-days per task. Sorting uses about 1 KB for each.
_DAYS_PER_TASK = 250_000

_PRODUCT_KEY = "produto_id"


def detect_seasonal_anomalies(sales: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Return product-days more than `threshold` standard deviations from expected revenue.

    `direction` is "jump" or "drop". A day without sales can be flagged as a drop.
    """
    score = col("score")
    return (
        score_days(sales)
        .filter(F.abs(score) > threshold)
        .withColumn("direction", when(score > 0, "jump").otherwise("drop"))
    )


def score_days(sales: DataFrame) -> DataFrame:
    """Return total_vendas, expected_total and a signed `score` per product and business day.

    Consecutive days without sales are also scored jointly to detect outages of low-volume products.
    """
    by_product = Window.partitionBy(_PRODUCT_KEY)
    expected = col("expected")
    has_sales = isnotnull("total")
    squared_residual = when(has_sales, col("deviation") ** 2)
    # Cap the squared residuals so anomalies do not inflate the product's variance estimate.
    capped_square = when(has_sales, least(squared_residual, 9 * col("high_square")))
    variance = (
        F.sum(capped_square).over(by_product) + _PRIOR_DAYS * _COUNT_VARIANCE
    ) / (count(capped_square).over(by_product) + _PRIOR_DAYS)
    stddev = sqrt(greatest(variance, expected * (_MIN_RELATIVE_NOISE / 2) ** 2))
    # Correct for multiple comparisons: every day with sales could start a long gap.
    excess_surprisal = col("surprise") - log(count("total").over(by_product))
    gap_score = when(excess_surprisal > 0, -sqrt(2 * excess_surprisal))
    return (
        _with_expected_units(_with_baseline_units(_build_product_days(sales)))
        .withColumn("deviation", _signed_sqrt(col("units")) - _signed_sqrt(expected))
        .withColumn("high_square", percentile(squared_residual, 0.8).over(by_product))
        .select(
            _PRODUCT_KEY,
            "data_venda",
            zeroifnull("total").alias("total_vendas"),
            F.round(expected * col("ticket"), 2).alias("expected_total"),
            F.round(least(col("deviation") / stddev, gap_score), 2).alias("score"),
        )
    )


def _build_product_days(sales: DataFrame) -> DataFrame:
    """Return each product's business days with their `shared` factor, partitioned by product."""
    valid_sales = sales.dropna(subset=[_PRODUCT_KEY, "data_venda", "valor"])
    daily = stage(
        valid_sales.groupBy(_PRODUCT_KEY, "data_venda").agg(
            F.sum("valor").alias("total"), count("*").alias("sales")
        )
    )
    # One row per calendar day.
    calendar, stats = stage_and_measure(
        daily.groupBy("data_venda")
        .agg(F.sum("sales").alias("all_sales"))
        .withColumn("day_no", row_number().over(Window.orderBy("data_venda")))
        .withColumn(
            "sales_onward", F.sum("all_sales").over(Window.orderBy(desc("data_venda")))
        ),
        days=count("*"),
    )
    intervals, span_stats = stage_and_measure(
        _build_sales_intervals(
            daily.join(broadcast(calendar), "data_venda"), stats["days"]
        ),
        days=zeroifnull(F.sum("span")),
    )
    release(daily)
    # Spark would size partitions by shuffle bytes, which ignores the rows added by gap filling.
    num_partitions = max(
        ceil(span_stats["days"] / _DAYS_PER_TASK),
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    global_factors = _seasonal_factors(_expand_to_days(intervals, calendar))
    days = _expand_to_days(
        intervals.repartition(num_partitions, _PRODUCT_KEY), calendar
    )
    return days.join(broadcast(global_factors), ["month", "weekday"])


def _build_sales_intervals(daily_sales: DataFrame, last_day_no: int) -> DataFrame:
    """Build one interval per sales day and the gap after it, together covering `span` days.

    `surprise` is the negative log probability that no sales day falls in the gap, and `fits` is
    false for implausible gaps. Each row also includes its product's `ticket` and `rate`.
    """
    by_product = Window.partitionBy(_PRODUCT_KEY)
    by_day = by_product.orderBy("day_no")
    span = lead("day_no", 1, last_day_no + 1).over(by_day) - col("day_no")
    remaining_volume = col("sales_onward") - col("all_sales")
    gap_volume = remaining_volume - lead("sales_onward", 1, 0).over(by_day)
    total_volume = F.max("sales_onward").over(by_product)
    log_prob_outside_gap = log1p(-col("unanswered") / total_volume)
    is_outage = (col("span") > _SILENT_DAYS) & (col("surprise") >= _SILENT_SURPRISE)
    outage_volume = F.sum(when(is_outage, col("unanswered")).otherwise(0)).over(
        by_product
    )
    ticket = median(nullifzero(F.abs("total").cast("double")) / col("sales")).over(
        by_product
    )
    return (
        daily_sales.withColumns({"span": span, "unanswered": gap_volume})
        .withColumn(
            "surprise", (1 - count("total").over(by_product)) * log_prob_outside_gap
        )
        .select(
            _PRODUCT_KEY,
            "total",
            "span",
            "surprise",
            col("day_no").alias("last_sold"),
            (~is_outage).alias("fits"),
            coalesce(ticket, lit(1.0)).alias("ticket"),
            (F.sum("sales").over(by_product) / (total_volume - outage_volume)).alias(
                "rate"
            ),
        )
    )


def _expand_to_days(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode intervals into daily rows with `total` and `units` (`total` divided by `ticket`).

    `surprise` is non-zero only on days without sales. Days where `fits` is true contribute
    `counted` to the estimates.
    """
    start = col("last_sold")
    has_sales = col("day_no") == start
    cap = _MAX_USUAL * (col("rate") * col("all_sales") + 1)
    return (
        intervals.withColumn(
            "day_no", explode(sequence(start, start + col("span") - 1))
        )
        .join(broadcast(calendar), "day_no")
        .withColumn("total", when(has_sales, col("total")))
        .withColumn("surprise", when(has_sales, 0.0).otherwise(col("surprise")))
        .withColumn("fits", has_sales | col("fits"))
        .withColumn("units", zeroifnull("total").cast("double") / col("ticket"))
        .withColumn("counted", when(col("fits"), least(greatest("units", lit(0)), cap)))
        .withColumns(
            {"month": truncate_to_month("data_venda"), "weekday": weekday("data_venda")}
        )
        .drop("last_sold", "span", "day_no", "all_sales", "sales_onward")
    )


def _seasonal_factors(days: DataFrame) -> DataFrame:
    """Compute `shared`, the global seasonal factor times weekday factor, per month and weekday."""

    def compute_factor(key: str, exposure: Column) -> Column:
        group = Window.partitionBy(key)
        return zeroifnull(
            try_divide(F.sum("counted").over(group), F.sum(exposure).over(group))
        )

    return (
        days.groupBy("month", "weekday")
        .agg(
            F.sum("counted").alias("counted"),
            F.sum(expr("if(fits, rate, 0)")).alias("rate"),
        )
        .withColumn("season", compute_factor("month", col("rate")))
        .withColumn(
            "shared", col("season") * compute_factor("weekday", expr("rate * season"))
        )
        .select("month", "weekday", "shared")
    )


def _with_baseline_units(days: DataFrame) -> DataFrame:
    """Add the baseline `usual`: the level in other months times seasonal and weekday factors."""
    by_product = Window.partitionBy(_PRODUCT_KEY)
    by_month, by_weekday = (
        Window.partitionBy(_PRODUCT_KEY, key) for key in ("month", "weekday")
    )

    def mask(name: str) -> Column:
        return zeroifnull(when(col("fits"), col(name)))

    def sum_other_months(name: str) -> Column:
        total = F.sum(mask(name))
        return total.over(by_product) - (1 - _OWN_MONTH) * total.over(by_month)

    overall = try_divide(
        *(F.sum(mask(name)).over(by_product) for name in ("counted", "shared"))
    )
    weekday_factor = (F.sum(mask("counted")).over(by_weekday) + _SHARED_SALES) / (
        zeroifnull(overall) * F.sum(mask("shared")).over(by_weekday) + _SHARED_SALES
    )
    level = zeroifnull(
        try_divide(sum_other_months("counted"), sum_other_months("pattern"))
    )
    with_pattern = days.withColumn("pattern", col("shared") * weekday_factor)
    return with_pattern.withColumn("usual", col("pattern") * level)


def _with_expected_units(days: DataFrame) -> DataFrame:
    """Add `expected`: the baseline `usual` adjusted for product-specific seasonality.

    A month is scaled by its median actual-to-baseline ratio if the shift is statistically
    significant and almost none of its days remain at the baseline.
    """
    by_product = Window.partitionBy(_PRODUCT_KEY)
    by_month = Window.partitionBy(_PRODUCT_KEY, "month")
    units = col("units")
    baseline = col("usual")
    ratio = col("ratio")
    is_busy = col("fits") & (baseline * 3 > avg(baseline).over(by_month))
    residual = when(col("is_busy"), _signed_sqrt(units) - _signed_sqrt(baseline))
    seasonal_error = F.abs(_signed_sqrt(units) - _signed_sqrt(baseline * ratio))
    # Estimate noise from day-to-day differences, which are robust to level shifts.
    noise = median(F.abs("change")).over(by_product)
    busy_days = count(residual).over(by_month)
    at_baseline = (seasonal_error > _DISSENT * col("noise")) & (
        F.abs(residual) < seasonal_error
    )
    is_seasonal = (
        (busy_days >= _SEASON_DAYS)
        & (ratio > 0)
        & (
            F.abs(avg(residual).over(by_month)) * sqrt(busy_days)
            > _DISSENT * col("noise")
        )
        & (count_if(at_baseline).over(by_month) <= _DISSENTING_DAYS)
    )
    return (
        days.withColumn("is_busy", is_busy)
        .withColumn(
            "ratio", median(when(col("is_busy"), units / baseline)).over(by_month)
        )
        .withColumn(
            "change", residual - lag(residual).over(by_product.orderBy("data_venda"))
        )
        .withColumn("noise", noise + _MIN_RELATIVE_NOISE / 2)
        .withColumn("expected", baseline * when(is_seasonal, ratio).otherwise(1.0))
    )


def _signed_sqrt(units: Column) -> Column:
    shifted = units + _ROOT_OFFSET
    return signum(shifted) * sqrt(F.abs(shifted))
