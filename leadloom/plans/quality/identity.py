"""Identity resolution: cluster the CRM ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number

from leadloom.functions.text import is_filled, trimmed
from leadloom.operators.components import connected_components
from leadloom.operators.grouping import salted_lookup_join
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize

# A user id with more CRM ids than this is treated as a shared login.
MAX_IDS_PER_PERSON = 20


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CRM ids linked directly or transitively by user id, across all snapshots."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.table("crm_history").drop("snapshot_date")
    return cluster_crm_ids(history.unionByName(warehouse.table("crm_leads")))


def cluster_crm_ids(crm_rows: DataFrame) -> DataFrame:
    """Return each non-empty ``crm_id`` with its cluster id (the smallest member) and cluster size."""
    id_pairs = materialize(
        crm_rows.filter(is_filled("crm_id"))
        .select("crm_id", trimmed(USER_ID_COLUMN).alias(USER_ID_COLUMN))
        .distinct()
    )
    members = connected_components(_build_edges(id_pairs)).withColumnRenamed(
        "node", "crm_id"
    )
    clusters = members.groupBy("component").agg(
        F.min("crm_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = salted_lookup_join(members, clusters, "component", spread_by="crm_id")
    return (
        id_pairs.select("crm_id")
        .distinct()
        .join(clustered, "crm_id", "left")
        .select(
            "crm_id",
            coalesce("cluster_id", "crm_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def _build_edges(id_pairs: DataFrame) -> DataFrame:
    """Build an edge between each CRM id and its user's smallest CRM id, excluding shared logins.

    Keeping one id over the limit is enough to detect a shared login. Spark applies this rank limit
    in each task before the shuffle, so the login's remaining rows are never shuffled.
    """
    user_window = Window.partitionBy(USER_ID_COLUMN)
    return (
        id_pairs.filter(is_filled(USER_ID_COLUMN))
        .withColumn("place", row_number().over(user_window.orderBy("crm_id")))
        .filter(col("place") <= MAX_IDS_PER_PERSON + 1)
        .withColumns(
            {
                "ids": count("*").over(user_window),
                "smallest": F.min("crm_id").over(user_window),
            }
        )
        .filter(col("ids") <= MAX_IDS_PER_PERSON)
        .selectExpr("smallest AS a", "crm_id AS b")
    )
