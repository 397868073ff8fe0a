"""Customer history, built from the customer table and its change log.

Each update either contains the customer's full new state or deletes the customer. Updates are
applied in order of changed_at and then update_id, regardless of arrival time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from salesflow.operators.joins import as_of_join
from salesflow.operators.ranking import get_earliest_per_key, get_latest_per_key
from salesflow.operators.windows import (
    next_value,
    previous_value,
    running_sum,
    slice_by_range,
    sliced_window,
)


def customer_versions(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each customer version and its validity interval.

    valid_from is null for the initial version from the customer table. valid_to is exclusive, and
    null for the current version. No-op updates create no version, and deletes leave a gap.
    """
    key, order = ["cliente_id"], ["changed_at"]
    state = struct("nome", "data_nascimento")
    nulls_last_order = [
        isnull("nome"),
        "nome",
        isnull("data_nascimento"),
        "data_nascimento",
    ]
    deduped_customers = get_earliest_per_key(
        customers.dropna(subset=key), key, nulls_last_order
    )
    changes = get_latest_per_key(updates, key + order, ["update_id"]).select(
        *key, *order, when(~col("is_deleted"), state).alias("state")
    )
    snapshot = deduped_customers.select(*key, state.alias("state"))
    events = slice_by_range(
        changes.unionByName(snapshot, allowMissingColumns=True), key + order
    )
    transitions = sliced_window(
        events, key, order, before=previous_value("state")
    ).filter(~col("state").eqNullSafe(col("before")))
    is_new_version = col("state").isNotNull()
    intervals = sliced_window(
        transitions,
        key,
        order,
        version=running_sum(is_new_version.cast("int")),
        valid_to=next_value("changed_at"),
    )
    return intervals.filter(is_new_version).selectExpr(
        "cliente_id",
        "CAST(version AS int)",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
    )


def with_customer_as_of(
    sales: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one row per sale, with the customer's nome as of the end of the sale date.

    `origin` is the source of the name: update, deleted, register or unknown.
    """
    snapshot = (
        customers.groupBy("cliente_id")
        .agg(F.min("nome").alias("nome"))
        .selectExpr("cliente_id", "struct(nome, 'register' AS origin) AS customer")
    )
    dated_updates = updates.selectExpr(
        "cliente_id",
        "to_date(changed_at) AS data_venda",
        "changed_at",
        "update_id",
        "if(is_deleted, NULL, nome) AS nome",
        "if(is_deleted, 'deleted', 'update') AS origin",
    )
    changes = (
        get_latest_per_key(
            dated_updates, ["cliente_id", "data_venda"], ["changed_at", "update_id"]
        )
        .selectExpr("cliente_id", "data_venda", "struct(nome, origin) AS customer")
        .unionByName(snapshot, allowMissingColumns=True)
    )
    return as_of_join(
        sales, changes, "cliente_id", "data_venda", "customer"
    ).selectExpr(
        *sales.columns,
        "customer.nome",
        "coalesce(customer.origin, 'unknown') AS origin"
    )
