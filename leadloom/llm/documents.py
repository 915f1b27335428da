"""Read corpus tables and build document keys that handle null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json, xxhash64

from leadloom.bounded import estimated_bytes

KEY_TYPE = "struct<doc_id long, print long>"

_ROW_GROUP_BYTES = 128 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``NAME.parquet`` from a corpus directory.

    A small table with few files is repartitioned, as it has too few row groups to use all cores.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if estimated_bytes(df) <= _ROW_GROUP_BYTES and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Return a compact composite ``key`` of ``doc_id`` and a hash of the text.

    The key is a struct, so it also matches in joins when ``doc_id`` is null.
    """
    fields = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("print"),
    ]
    # Stored keys have nullable fields. Match that type to avoid a cast and extra shuffle in joins.
    return struct(*fields).cast(KEY_TYPE).alias("key")


def min_document_key(key_col: str = "key") -> Column:
    """Aggregate to the document key with the smallest ``doc_id``; null ids sort last."""
    return min_by(key_col, struct(col(key_col)["doc_id"].isNull(), key_col))


def deduplicate_by_key(docs_df: DataFrame) -> DataFrame:
    """Return one record per ``key``, with all original columns in a ``row`` struct.

    Ties between rows with the same id and text are broken deterministically by the other columns.
    """
    tiebreak_cols = [
        docs_df[f"`{name.replace('`', '``')}`"]
        for name in docs_df.columns
        if name != "text"
    ]
    keyed_df = docs_df.select(
        document_key(),
        struct("*").alias("row"),
        to_json(struct(*tiebreak_cols)).alias("tie"),
    )
    return keyed_df.groupBy("key").agg(min_by("row", "tie").alias("row"))


def filter_documents_by_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs_df``, with all its columns, for each ``key`` in ``keys_df``."""
    return deduplicate_by_key(docs_df).join(keys_df, "key", "left_semi").select("row.*")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
