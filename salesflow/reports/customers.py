"""Customer-level reports.

The customer table is not assumed to be clean. A sale joins to every row with its customer id, so
an id listed twice has its sales counted twice. Unmatched sales are kept with null customer
columns. Null ids never match.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from salesflow.columns import CUSTOMER_FIELDS
from salesflow.functions.dates import (
    age_in_years,
    format_month,
    truncate_to_month,
    calendar_months_between,
)
from salesflow.functions.money import percent_of
from salesflow.operators.joins import (
    HotKeys,
    find_expanding_hot_keys,
    expanding_join,
    lookup_join,
)
from salesflow.operators.totals import (
    measure_columns,
    merged_subtotal_columns,
    scale_subtotals,
    subtotals,
)
from salesflow.operators.windows import (
    group_sum,
    row_number,
    running_sum,
    slice_by_range,
    sliced_window,
)

# Sentinel used in the customer table when the birth date was not collected.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def with_customer(
    sales: DataFrame, customers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Enrich each sale with its customer's nome and data_nascimento."""
    customer_dim = customers.select(*CUSTOMER_FIELDS)
    return expanding_join(sales, customer_dim, "cliente_id", hot_keys=hot_keys)


def find_hot_customer_keys(sales: DataFrame, customers: DataFrame) -> HotKeys:
    """Precompute `hot_keys` so `with_customer` can skip skew detection on batches of `sales`."""
    return find_expanding_hot_keys(
        sales, customers.select(*CUSTOMER_FIELDS), "cliente_id"
    )


def count_customer_names(customers: DataFrame) -> DataFrame:
    """Return one row per customer id and name, with its row count as `copies`."""
    return customers.groupBy("cliente_id", "nome").agg(count("*").alias("copies"))


def customer_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute total_vendas, quantidade_vendas and ticket_medio per cliente_id and nome."""
    return customer_summary_from_subtotals(subtotals(sales, ["cliente_id"]), customers)


def customer_summary_from_subtotals(
    customer_subtotals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the customer summary from one subtotal per id."""
    joined = join_customer_names(customer_subtotals, count_customer_names(customers))
    return joined.select("cliente_id", "nome", *measure_columns())


def join_customer_names(
    customer_subtotals: DataFrame, name_counts: DataFrame
) -> DataFrame:
    """Join subtotals to the output of `count_customer_names`, giving one per id and name.

    `copies` is null for an unmatched id. Joining after the aggregation shuffles one row per
    customer instead of one per sale, so a walk-in account with a third of all sales causes no skew.
    """
    joined = expanding_join(
        customer_subtotals, name_counts, "cliente_id", one_row_per_key=True
    )
    return scale_subtotals(joined, coalesce("copies", lit(1)))


def person_summary(sales: DataFrame, customer_groups: DataFrame) -> DataFrame:
    """Compute sales measures and the number of customer_ids with purchases per person_id.

    `customer_groups` has one row per registered cliente_id, mapping it to its person's group_id.
    An unmapped buyer is treated as a separate person. Unlike in the customer summary, every sale
    counts exactly once.
    """
    person_id = coalesce("group_id", "cliente_id").alias("person_id")
    return (
        subtotals(sales, ["cliente_id"])
        .join(customer_groups, "cliente_id", "left")
        .groupBy(person_id)
        .agg(count("cliente_id").alias("customer_ids"), *merged_subtotal_columns())
        .select("person_id", "customer_ids", *measure_columns())
    )


def revenue_ranking(sales: DataFrame) -> DataFrame:
    """Rank buyers by descending revenue, with the running total and its share of all revenue."""
    totals = (
        sales.dropna(subset=["cliente_id", "valor"])
        .groupBy("cliente_id")
        .agg(F.sum("valor").alias("total_vendas"))
    )
    order = [-col("total_vendas"), "cliente_id"]
    ranked = sliced_window(
        slice_by_range(totals, order),
        [],
        order,
        place=row_number(),
        running_total=running_sum("total_vendas"),
        revenue=group_sum("total_vendas"),
    )
    share = percent_of(col("running_total"), col("revenue")).alias("running_percent")
    return ranked.select("cliente_id", "total_vendas", "place", "running_total", share)


def sales_by_age_band(
    sales: DataFrame, customers: DataFrame, band_years: int = 10
) -> DataFrame:
    """Compute sales measures and distinct buyers by the buyer's age band on the sale date.

    Each sale counts once: if a customer has multiple birth dates, the earliest known one is used.
    Sales whose buyer's age cannot be determined fall in the null band.
    """
    birth_dates = (
        customers.filter(col("data_nascimento") != UNKNOWN_BIRTH_DATE)
        .groupBy("cliente_id")
        .agg(F.min("data_nascimento").alias("born"))
    )
    age = age_in_years(col("born"), col("data_venda"))
    age_band = (age - age % band_years).alias("age_band")
    return (
        subtotals(
            lookup_join(sales, birth_dates, ["cliente_id"]), [age_band, "cliente_id"]
        )
        .groupBy("age_band")
        .agg(*merged_subtotal_columns(), count("cliente_id").alias("buyers"))
        .select("age_band", *measure_columns(), "buyers")
    )


def cohorts(sales: DataFrame) -> DataFrame:
    """Compute buyers, retention and revenue by first-purchase month and months elapsed."""
    customer_months = (
        sales.dropna(subset=["cliente_id", "data_venda"])
        .groupBy("cliente_id", truncate_to_month("data_venda").alias("month"))
        .agg(F.sum("valor").alias("total_vendas"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("cliente_id"))
        )
    )
    # Every member buys in month 0, so the maximum buyer count equals the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("first_month"))
    return (
        customer_months.groupBy("first_month", "month")
        .agg(count("*").alias("buyers"), F.sum("total_vendas").alias("total_vendas"))
        .select(
            format_month("first_month").alias("cohort"),
            calendar_months_between("first_month", "month").alias("months_since"),
            "buyers",
            cohort_size.alias("cohort_size"),
            percent_of(col("buyers"), cohort_size).alias("retention_percent"),
            "total_vendas",
        )
    )
