"""Entity resolution for customers registered under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, regexp_replace, trim

from salesflow.operators.components import connected_components
from salesflow.operators.joins import lookup_join
from salesflow.operators.spelling import one_edit_links
from salesflow.reports.customers import UNKNOWN_BIRTH_DATE


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Return each cliente_id with the smallest id (group_id) and size of its duplicate group.

    Two ids match if they share a known birth date and their names are within edit distance 1,
    ignoring case and extra spaces. Groups are the connected components of the match graph.
    """
    normalized_name = trim(regexp_replace(lower("nome"), " {2,}", " "))
    candidates = (
        customers.dropna()
        .filter((col("data_nascimento") != UNKNOWN_BIRTH_DATE) & (trim("nome") != ""))
        .withColumn("match_name", normalized_name)
    )
    edges = one_edit_links(
        candidates, "cliente_id", "match_name", block="data_nascimento"
    )
    members = connected_components(edges).withColumnRenamed("node", "cliente_id")
    groups = members.groupBy("component").agg(
        F.min("cliente_id").alias("group_id"), count("*").alias("group_size")
    )
    ids = customers.select("cliente_id").dropna().distinct()
    return ids.join(
        lookup_join(members, groups, ["component"]), "cliente_id", "left"
    ).select(
        "cliente_id",
        coalesce("group_id", "cliente_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
