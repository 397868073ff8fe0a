"""Recommend products that each customer has not purchased yet.

Customers are clustered by a mixture model, fitted by hard expectation-maximisation and seeded with
the buyers of the best sellers. Each cluster ranks every product, and a customer is recommended
their cluster's top unpurchased products. All steps are linear in the number of purchases: no
customer is scored against the whole catalogue and no product pairs are generated. Scores are
integers, so the result is deterministic regardless of partitioning.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    posexplode,
    transform,
)

from salesflow.operators.joins import lookup_join
from salesflow.operators.ranking import top_n_per_group, with_rank
from salesflow.storage.scratch import release, stage, stage_and_measure, stage_result


@dataclass(frozen=True)
class RecommenderSettings:
    """Hyperparameters: cluster count, EM iterations and global popularity smoothing weight."""

    groups: int = 16
    iterations: int = 2
    popularity_weight: float = 0.3


def recommend_products(
    sales_df: DataFrame,
    before: date,
    top_n: int = 5,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Return up to `top_n` unpurchased products per customer, ranked by `place`.

    Only purchases dated earlier than `before` are considered.
    """
    purchases = stage(
        sales_df.filter((col("valor") > 0) & (col("data_venda") < before))
        .select("cliente_id", "produto_id")
        .dropna()
        .distinct()
    )
    members = _initialize_clusters(purchases, settings.groups)
    for _ in range(settings.iterations):
        with _compute_affinities(purchases, members, settings) as affinities_df:
            release(members)
            members = _reassign_clusters(purchases, affinities_df, settings.groups)
    with _compute_affinities(purchases, members, settings) as affinities_df:
        scores_df = affinities_df.select(
            "produto_id", posexplode("affinities").alias("taste", "affinity")
        )
        order_by = [-col("affinity"), "produto_id"]
        rankings_df = stage_result(
            lambda: with_rank(scores_df, ["taste"], order_by).drop("affinity")
        )
    rankings_df = rankings_df.withColumnRenamed("place", "position")
    return _select_top_unpurchased(purchases, members, rankings_df, top_n)


def _initialize_clusters(purchases: DataFrame, num_clusters: int) -> DataFrame:
    """Seed one cluster per best seller, assigning buyers of several to the least popular one."""
    popularity_df = (
        purchases.groupBy("produto_id").count().orderBy(desc("count"), "produto_id")
    )
    seed_ids = lit([row.produto_id for row in popularity_df.take(num_clusters)]).cast(
        "array<bigint>"
    )
    cluster_expr = F.max(array_position(seed_ids, col("produto_id"))) - 1
    return _compute_memberships(purchases, cluster_expr)


def _compute_memberships(purchases: DataFrame, cluster_expr: Column) -> DataFrame:
    """Return each customer's cluster, given by the aggregate `cluster_expr`, and purchase count."""
    agg_exprs = cluster_expr.cast("int").alias("taste"), count("*").alias("owned")
    return stage(purchases.groupBy("cliente_id").agg(*agg_exprs))


@contextmanager
def _compute_affinities(
    purchases: DataFrame, members: DataFrame, settings: RecommenderSettings
) -> Iterator[DataFrame]:
    """Yield each product's log-probability per cluster, scaled by 1e6 and cast to an integer.

    The DataFrame is only valid inside the `with` block.
    """
    cluster_ids = range(settings.groups)
    counts_df = (
        lookup_join(purchases, members, ["cliente_id"], "inner")
        .groupBy("produto_id")
        .agg(
            count("*").alias("buyers"),
            *(
                expr(f"count_if(taste = {cluster_id}) AS buyers_{cluster_id}")
                for cluster_id in cluster_ids
            ),
        )
    )
    counts_df, totals = stage_and_measure(
        counts_df, **{name: F.sum(name) for name in counts_df.columns[1:]}
    )

    def weighted_share(name: str, weight: float) -> Column:
        return col(name) * (weight / (totals[name] or 1))

    global_share = weighted_share("buyers", settings.popularity_weight)
    cluster_shares = array(
        *(
            weighted_share(f"buyers_{cluster_id}", 1 - settings.popularity_weight)
            for cluster_id in cluster_ids
        )
    )
    affinities = transform(
        cluster_shares, lambda share: (log(share + global_share) * 1e6).cast("bigint")
    )
    yield counts_df.select("produto_id", affinities.alias("affinities"))
    release(counts_df)


def _reassign_clusters(
    purchases: DataFrame, affinities_df: DataFrame, num_clusters: int
) -> DataFrame:
    """Assign each customer to the cluster that maximises the log-likelihood of their purchases."""
    log_likelihoods = array(
        *(expr(f"sum(affinities[{cluster_id}])") for cluster_id in range(num_clusters))
    )
    scored_df = lookup_join(purchases, affinities_df, ["produto_id"], "inner")
    return _compute_memberships(
        scored_df, array_position(log_likelihoods, array_max(log_likelihoods)) - 1
    )


def _select_top_unpurchased(
    purchases: DataFrame, members: DataFrame, rankings_df: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's `top_n` unpurchased products from their cluster's ranking.

    These rank within `top_n` positions of the start or of a purchased product, and at most `top_n`
    beyond the customer's purchase count, so only those candidates need to be checked.
    """
    clustered_purchases_df = lookup_join(purchases, members, ["cliente_id"], "inner")
    candidates_df = (
        lookup_join(
            clustered_purchases_df, rankings_df, ["taste", "produto_id"], "inner"
        )
        .filter(col("position") < col("owned") + top_n)
        .drop("produto_id")
        .unionByName(members.withColumn("position", lit(0)))
        .withColumn("step", explode(lit(list(range(top_n + 1)))))
        .groupBy(
            "cliente_id", "taste", (col("position") + col("step")).alias("position")
        )
        .agg(F.min("step").alias("distance"))
        .filter("distance > 0")
    )
    top_candidates_df = stage(
        top_n_per_group(candidates_df, ["cliente_id"], ["position"], top_n)
    )
    return lookup_join(
        top_candidates_df, rankings_df, ["taste", "position"], "inner"
    ).selectExpr("cliente_id", "CAST(place AS int)", "produto_id")
