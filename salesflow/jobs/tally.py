"""Compute all the aggregates a job needs in a single scan of each input file.

Parsing text is the most expensive step of a run, so each line is parsed once to produce
subtotals for several grouping sets, together with the counts of loaded and rejected lines.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from salesflow.errors import EmptyInputError
from salesflow.functions.dates import truncate_to_month
from salesflow.functions.money import sum_or_zero
from salesflow.jobs.extract import log_customer_count, log_line_counts
from salesflow.operators.totals import SUBTOTALS, aggregate_levels, subtotal_columns
from salesflow.reports.customers import count_customer_names
from salesflow.sources.fixed_width import is_record
from salesflow.storage.scratch import stage_and_measure


@dataclass(frozen=True)
class SalesAggregates:
    """Sales subtotals at several aggregation levels, with the number of `groups` per level."""

    subtotals: DataFrame
    levels: Mapping[str, Sequence[str]]
    groups: Mapping[str, int]
    sales_loaded: int
    lines_rejected: int

    def by(self, level: str) -> DataFrame:
        """Return the subtotals of the loaded sales at one aggregation level."""
        level_df = self.subtotals.filter((col("level") == level) & col("loaded"))
        return level_df.select(*self.levels[level], *SUBTOTALS)

    def require_sales(self) -> None:
        """Raise `EmptyInputError` if no sales were loaded."""
        if not self.sales_loaded:
            raise EmptyInputError(
                f"no sale was loaded; {self.lines_rejected} lines were rejected"
            )


@dataclass(frozen=True)
class CustomerAggregates:
    """The output of `count_customer_names` and the total number of customer rows."""

    names: DataFrame
    customers_loaded: int

    def require_customers(self) -> None:
        """Raise `EmptyInputError` if no customers were loaded."""
        if not self.customers_loaded:
            raise EmptyInputError("no customer was loaded")


def aggregate_customers(customers: DataFrame) -> CustomerAggregates:
    """Aggregate the customer records and log their row count."""
    names, metrics = stage_and_measure(
        count_customer_names(customers), rows=sum_or_zero("copies")
    )
    log_customer_count(metrics["rows"])
    return CustomerAggregates(names, metrics["rows"])


def aggregate_sale_lines(lines: DataFrame, **levels: Sequence[str]) -> SalesAggregates:
    """Aggregate parsed lines by named grouping sets (sale fields or `month`) and log the counts."""
    subtotals = aggregate_levels(
        lines.withColumns(
            {"loaded": is_record(), "month": truncate_to_month("data_venda")}
        ),
        {name: ["loaded", *keys] for name, keys in levels.items()},
        subtotal_columns(),
    )
    level, loaded = col("level"), col("loaded")
    # Every level covers all input lines, so count them from the first level only.
    line_count = when(level == next(iter(levels)), col("row_count"))
    staged, counts = stage_and_measure(
        subtotals,
        sales_loaded=sum_or_zero(when(loaded, line_count)),
        lines_rejected=sum_or_zero(when(~loaded, line_count)),
        **{name: count_if(loaded & (level == name)) for name in levels},
    )
    log_line_counts(counts["sales_loaded"], counts["lines_rejected"])
    groups = {name: counts[name] for name in levels}
    return SalesAggregates(
        staged, levels, groups, counts["sales_loaded"], counts["lines_rejected"]
    )
