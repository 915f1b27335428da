"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

A decision tree classifies each block as content or boilerplate from its enclosing markup and the
word count and link density of the block and its two neighbours. It is trained on a small labelled
dataset. ``labelled_blocks.csv`` contains labelled blocks from synthetic pages in common layouts.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from leadloom.bounded import collect_if_small
from leadloom.errors import ConfigError
from leadloom.llm.arrays import lengths_to_offsets, split_array_by_size
from leadloom.llm.decision_tree import DecisionTree
from leadloom.llm.documents import read_table
from leadloom.llm.html_blocks import Block, extract_text_blocks

FEATURES = (
    "in_furniture",
    "article_side",
    "link_density",
    "words",
    "is_title",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)

_BATCH_BYTES = 4 << 20
_PADDING_BLOCK = Block("", 0, 0.0, False, False, False)


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return a row of :data:`FEATURES` for each block of one page.

    ``article_side`` is 1 inside a marked article, -1 outside it, and 0 if the page has none.
    """
    has_article = any(block.in_article and not block.in_furniture for block in blocks)
    padded = [_PADDING_BLOCK, *blocks, _PADDING_BLOCK]
    rows = [
        (
            block.in_furniture,
            has_article * (2 * block.in_article - 1),
            block.link_density,
            block.words,
        )
        + (
            block.is_title,
            prev_block.words,
            prev_block.link_density,
            next_block.words,
            next_block.link_density,
        )
        for prev_block, block, next_block in zip(padded, blocks, padded[2:])
    ]
    return np.array(rows, np.float64).reshape(-1, len(FEATURES))


def train_classifier(
    labelled_df: DataFrame | None = None, max_blocks: int = 10_000
) -> DecisionTree:
    """Fit the tree on ``labelled_df`` (at most ``max_blocks`` rows) or on the bundled dataset.

    Required columns are ``page``, ``position`` within the page, ``is_content``, and every field of
    :class:`leadloom.llm.html_blocks.Block` except ``text``. Rows with nulls are dropped.
    """
    columns = ["page", "position", *Block._fields[1:], "is_content"]
    if labelled_df is None:
        with resources.files(__package__).joinpath("labelled_blocks.csv").open(
            "rb"
        ) as csv_file:
            training_pdf = pd.read_csv(csv_file)
    else:
        rows = collect_if_small(labelled_df.select(*columns).dropna(), max_blocks)
        if not rows:
            raise ConfigError(
                f"the labelled table must have from 1 to {max_blocks} whole rows"
            )
        training_pdf = pd.DataFrame(rows, columns=columns)
    training_pdf = training_pdf.sort_values(columns)
    page_features = [
        block_features(list(page.itertuples()))
        for _, page in training_pdf.groupby("page")
    ]
    features = np.concatenate(page_features)
    labels = training_pdf["is_content"].to_numpy(bool)
    # A short block is a different signal inside a marked article than elsewhere. Force this split
    # at the root so a small training set does not generalise from one case to the other.
    root_feature = FEATURES.index("article_side")
    in_article = features[:, root_feature] > 0.5
    branches = (
        DecisionTree.fit(features[mask], labels[mask])
        for mask in (~in_article, in_article)
    )
    return DecisionTree(True, root_feature, 0.5, tuple(branches))


def extract_content_batch(pages: Sequence[str | None], tree: DecisionTree) -> list[str]:
    """Return each page's content blocks, one per line."""
    blocks = [extract_text_blocks(page or "") for page in pages]
    predictions = tree.predict(np.concatenate(list(map(block_features, blocks))))
    content_masks = np.split(
        predictions, lengths_to_offsets(list(map(len, blocks)))[1:-1]
    )
    return [
        "\n".join(block.text for block in compress(*page))
        for page in zip(blocks, content_masks)
    ]


def extract_main_text(
    pages_df: DataFrame, tree: DecisionTree | None = None
) -> DataFrame:
    """Add or replace the ``text`` column with the main content of each row's full ``html``.

    Rows are processed independently. Null, empty and boilerplate-only pages produce ``''``.
    """
    tree = tree or train_classifier()

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        text_chunks = (
            extract_content_batch(chunk.to_pylist(), tree)
            for chunk in split_array_by_size(html, _BATCH_BYTES)
        )
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in text_chunks])

    return pages_df.withColumn("text", main_text_udf(col("html").cast("string")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page in the corpus."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )
