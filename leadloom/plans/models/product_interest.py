"""Impute missing product interests from leads' campaign visits."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, get, lit

from leadloom.functions.text import is_filled, null_if_empty
from leadloom.operators.sessions import has_user
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.workspace import materialize

# One in N labelled leads is held out from training and scored to measure accuracy.
HOLDOUT_MODULUS = 5


def product_interest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product for leads with no product interest and for a labelled holdout set.

    Trains a Naive Bayes classifier on the products advertised by the campaigns each lead visited.
    """
    leads = materialize(_leads_with_topics(Warehouse(spark, data_dir)))
    training = leads.filter(col("is_labelled") & ~col("held_out"))
    leads_to_score = leads.filter(col("held_out") | col("product_interest").isNull())
    if training.isEmpty():
        null_product = lit(None).cast("string")
        return leads_to_score.select(
            USER_ID_COLUMN, "held_out", null_product.alias("predicted_product")
        )

    label_indexer = StringIndexer(inputCol="product_interest", outputCol="label").fit(
        training
    )
    stages = [CountVectorizer(inputCol="topics", outputCol="features"), NaiveBayes()]
    model = Pipeline(stages=stages).fit(label_indexer.transform(training))
    predicted_product = get(lit(label_indexer.labels), col("prediction").cast("int"))
    return model.transform(leads_to_score).select(
        USER_ID_COLUMN, "held_out", predicted_product.alias("predicted_product")
    )


def _leads_with_topics(warehouse: Warehouse) -> DataFrame:
    """Return leads that visited a campaign in the taxonomy, with one topic per such campaign.

    A topic is the campaign's product, falling back to its name. The taxonomy bounds the array size.
    """
    campaigns = warehouse.campaigns()
    topics = (
        warehouse.sessions()
        .filter(has_user())
        .join(campaigns, "campaign_name")
        .select(USER_ID_COLUMN, "campaign_name", "product")
        .distinct()
        .groupBy(USER_ID_COLUMN)
        .agg(
            collect_list(coalesce(null_if_empty("product"), "campaign_name")).alias(
                "topics"
            )
        )
    )
    products = campaigns.filter(is_filled("product")).select("product").distinct()
    is_labelled = col("product").isNotNull()
    return (
        warehouse.leads()
        .join(topics, USER_ID_COLUMN)
        .join(products, col("product_interest") == col("product"), "left")
        .select(
            USER_ID_COLUMN,
            "topics",
            "product_interest",
            is_labelled.alias("is_labelled"),
            (is_labelled & (col("line_id") % HOLDOUT_MODULUS == 0)).alias("held_out"),
        )
    )
