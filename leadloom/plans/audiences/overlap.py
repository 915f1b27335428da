"""Audience overlap between the campaigns in the taxonomy."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadloom.bounded import broadcast_if_small, collect_config
from leadloom.operators.cooccurrence import count_shared_members
from leadloom.operators.sessions import has_user
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact shared user count and Jaccard index for each pair of taxonomy campaigns."""
    warehouse = Warehouse(spark, data_dir)
    taxonomy = collect_config(
        warehouse.table("campaigns").select("campaign_name"), "the taxonomy"
    )
    campaign_names = pa.array(
        sorted(row.campaign_name for row in taxonomy), pa.string()
    )
    campaign_ids = pa.array(range(len(campaign_names)), pa.int64())
    campaign_lookup = spark.createDataFrame(
        pa.table({"campaign_name": campaign_names, "item": campaign_ids})
    )
    campaign_lookup = broadcast_if_small(campaign_lookup)

    memberships = (
        warehouse.sessions()
        .filter(has_user())
        .join(campaign_lookup, "campaign_name")
        .select(col(USER_ID_COLUMN).alias("member"), "item")
    )
    pair_counts = materialize(count_shared_members(memberships, len(campaign_names)))
    audience_sizes = (
        pair_counts.filter("item_a = item_b")
        .selectExpr("item_a AS item", "shared AS users")
        .join(campaign_lookup, "item")
    )
    return (
        pair_counts.filter("item_a < item_b")
        .join(audience_sizes.toDF("item_a", "users_a", "campaign_a"), "item_a")
        .join(audience_sizes.toDF("item_b", "users_b", "campaign_b"), "item_b")
        .selectExpr(
            "campaign_a",
            "campaign_b",
            "users_a",
            "users_b",
            "shared AS shared_users",
            "shared / (users_a + users_b - shared) AS jaccard",
        )
    )
