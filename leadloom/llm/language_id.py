"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest in-vocabulary n-grams. A feature missing
from a language incurs a fixed penalty. The language with the highest mean word score is predicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_distinct,
    crc32,
    explode,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    when,
    xxhash64,
)

from leadloom.bounded import collect_if_small
from leadloom.errors import InvalidInputError
from leadloom.llm.arrays import lengths_to_offsets, split_array_by_size, concat_ranges
from leadloom.llm.documents import read_table, text_or_empty
from leadloom.llm.sharing import broadcast_rows, broadcast_with_code
from leadloom.workspace import materialize, scratch_folder

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 5

# Longer words contribute only their n-grams to the model.
MAX_WORD_LENGTH = 64

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SparseColumnMatrix:
    """A compressed sparse column (CSC) matrix whose missing entries equal ``default``.

    Column ``n`` is stored in ``values`` and ``rows`` from ``offsets[n]`` to ``offsets[n + 1]``.
    Storage is sparse because most languages lack most features.
    """

    height: int
    offsets: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    default: float

    def __getitem__(self, index: tuple[slice, int | np.ndarray]) -> np.ndarray:
        rows, columns = index
        col_ids = np.atleast_1d(columns)
        counts = self.offsets[col_ids + 1] - self.offsets[col_ids]
        entries = concat_ranges(self.offsets[col_ids], counts)
        dense = np.full((self.height, len(col_ids)), self.default, self.values.dtype)
        dense[self.rows[entries], np.repeat(np.arange(len(col_ids)), counts)] = (
            self.values[entries]
        )
        return dense.reshape(self.height, *np.shape(columns))[rows]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies with one row per language and one column per vocabulary word or n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    log_frequencies: SparseColumnMatrix

    def evidence(self, word: str) -> Sequence[int]:
        """Return a word's feature indices, backing off to its longest in-vocabulary n-grams."""
        if word in self.words:
            return (self.words[word],)
        padded, ngram_index = f" {word} ", self.grams
        for size in range(MAX_NGRAM_LENGTH, 1, -1):
            ngrams = [padded[i : i + size] for i in range(len(padded) - size + 1)]
            if feature_ids := [
                ngram_index[ngram] for ngram in ngrams if ngram in ngram_index
            ]:
                return feature_ids
        return [ngram_index[char] for char in word if char in ngram_index]

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text.

        The score is the top language's softmax probability times the fraction of words with at
        least one known feature. Text in a script not seen during training therefore scores 0.
        """
        tokenize = regex.compile(_WORD_PATTERN).findall
        tokenized = [tokenize(text.lower()) if self.languages else [] for text in texts]
        word_counts = np.array(list(map(len, tokenized)))
        word_ids, unique_words = pd.factorize(
            np.fromiter(chain.from_iterable(tokenized), object)
        )
        columns, counts = [], []
        for feature_ids in map(self.evidence, unique_words):
            columns += feature_ids
            counts.append(len(feature_ids))

        (columns, used_ids), counts = pd.factorize(np.array(columns, int)), np.array(
            counts, int
        )
        word_scores = _segment_means(self.log_frequencies[:, used_ids], columns, counts)
        # Words are not independent, so scale the mean by the square root of the word count.
        scores = _segment_means(word_scores, word_ids, word_counts) * np.sqrt(
            word_counts
        )
        (coverage,) = _segment_means(np.array([counts > 0]), word_ids, word_counts)
        confidence = coverage / np.exp(scores - scores.max(0)).sum(0)
        labels = np.array([*self.languages, UNDETERMINED], object)
        predictions = [labels[np.where(word_counts, scores.argmax(0), -1)], confidence]
        return pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])


def train_model(
    labelled_df: DataFrame, texts_per_language: int = 1500
) -> LanguageModel:
    """Train a model on the rows with non-null ``text`` and ``lang``.

    The model is fitted on a deterministic sample of at most ``texts_per_language`` distinct full
    texts per language. The vocabulary is not pruned, so each language's frequencies are independent
    of the other languages. If no rows qualify, the model has no languages.
    """
    words = _sample_per_language(labelled_df, texts_per_language).select(
        "lang",
        explode(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)).alias("word"),
    )
    padded = concat(lit(" "), "word", lit(" "))
    ngrams = [
        regexp_extract_all(padded, lit(f"(?=(.{{{size}}}))"))
        for size in range(1, MAX_NGRAM_LENGTH + 1)
    ]
    full_word = when(length("word") <= MAX_WORD_LENGTH, array("word"))
    counts = (
        words.groupBy("lang", "word")
        .count()
        .select(
            "lang",
            "count",
            posexplode(array(full_word, *ngrams)).alias("size", "features"),
        )
        .select("lang", "count", "size", explode("features").alias("feature"))
        .groupBy("lang", "size", "feature")
        .agg(F.sum("count").alias("count"))
    )
    with scratch_folder(labelled_df.sparkSession) as scratch_dir:
        counts = materialize(counts, scratch_dir)
        totals = counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
        log_frequencies = counts.join(broadcast(totals), ["lang", "size"]).selectExpr(
            "lang", "size", "feature", "ln(count / total) AS log_frequency"
        )
        return _build_model(log_frequencies.toArrow())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken by language in code point order. Rows are scored independently.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score is at least ``min_score``, unchanged.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(_WORD_PATTERN))
    return docs.where(_predict_language(docs.sparkSession, model)["score"] >= min_score)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir).withColumn("held_out", held_out)
    model = train_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _sample_per_language(labelled_df: DataFrame, limit: int) -> DataFrame:
    valid_df = labelled_df.select(col("lang").cast("string"), "text").dropna()
    # Duplicate texts have the same sampling hash, so count them once.
    distinct_counts = valid_df.groupBy("lang").agg(count_distinct(xxhash64("text")))
    language_counts = collect_if_small(distinct_counts, MAX_LANGUAGES)
    if language_counts is None:
        raise InvalidInputError(f"the labels name more than {MAX_LANGUAGES} languages")
    rates = [(lang, 2 * limit / count) for lang, count in language_counts]
    rates = broadcast_rows(valid_df.sparkSession, rates, "lang string, rate double")
    # Downsample to about twice the limit first, so no task has to rank all of a language's rows.
    sample_key = pmod(xxhash64("text"), lit(2**53)) / 2**53
    sampled_df = valid_df.join(rates, "lang").where(sample_key < col("rate")).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return sampled_df.withColumn("rank", rank).where(col("rank") <= limit)


def _build_model(table: pa.Table) -> LanguageModel:
    sort_keys = [("size", "ascending"), ("feature", "ascending")]
    table = table.sort_by(sort_keys)
    features = table.group_by(["size", "feature"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    features = features.sort_by(sort_keys)
    names = features["feature"].to_pylist()
    word_count = int(np.count_nonzero(features["size"].to_numpy() == 0))
    word_index = {word: column for column, word in enumerate(names[:word_count])}
    ngram_index = {
        ngram: column for column, ngram in enumerate(names[word_count:], word_count)
    }

    languages = table["lang"].unique().sort()
    values = table["log_frequency"].to_numpy()
    log_frequencies = SparseColumnMatrix(
        height=max(len(languages), 1),
        offsets=lengths_to_offsets(features["count_all"].to_numpy()),
        rows=pc.index_in(table["lang"], languages).to_numpy(),
        values=values.astype(np.float32),
        # Unseen features get one tenth of the lowest observed frequency.
        default=values.min(initial=0) - np.log(10),
    )
    return LanguageModel(
        languages.to_pylist(), word_index, ngram_index, log_frequencies
    )


def _segment_means(
    scores: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Average each row over consecutive ``columns`` segments sized by ``counts`` (0 if empty)."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    sums = [np.bincount(segment_ids, row[columns], len(counts)) for row in scores]
    return np.array(sums) / np.maximum(counts, 1)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = broadcast_with_code(spark, model)

    @arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        chunks = split_array_by_size(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [model_bc.value.predict(chunk.to_pylist()) for chunk in chunks]
        )

    return predict_udf(text_or_empty())
