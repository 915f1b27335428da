"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and
becomes the next stage's ``docs``, so executor loss never recomputes an earlier stage. All stages
but the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from leadloom.llm.documents import filter_documents_by_keys, read_table
from leadloom.llm.exact_dedup import deduplicate
from leadloom.llm.language_id import filter_by_language_score, train_model
from leadloom.llm.mixing import assign_cyclic_weights, mix_sources
from leadloom.llm.packing import tokenize_and_split, pack
from leadloom.llm.simhash import near_duplicates
from leadloom.session import build_session
from leadloom.workspace import materialize, remove_work_folders


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no single labelled language.

    Rows with a null ``lang`` are excluded from training, but are still scored and filtered.
    """
    return filter_by_language_score(docs, train_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the smallest id.

    Null text is treated as empty, and null ids sort last.
    """
    return filter_documents_by_keys(docs, deduplicate(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash cluster.

    All texts without words, including nulls, form one cluster. Null ids sort last.
    """
    clusters = near_duplicates(docs, shingle_words=3, distance=3)
    return filter_documents_by_keys(docs, clusters.filter("is_first"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with cyclic weights 1, 2, 3, 1, ..., repeating upsampled rows.

    A null source sorts last, and texts without words are never sampled.
    """
    return mix_sources(docs, assign_cyclic_weights(docs)).rows_of(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 2048-token sequence.

    Duplicate rows are packed separately. Null or empty text yields only the end-of-document token.
    """
    return pack(tokenize_and_split(docs, end_id=0)).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("language_id", drop_unidentified),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.local)
    try:
        run(spark, args.data_dir).write.parquet(args.output)
    finally:
        remove_work_folders(spark)


if __name__ == "__main__":
    main()
