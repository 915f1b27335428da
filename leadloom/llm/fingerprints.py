"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of lowercase words weighted by term frequency. A sample is a word and a quantised
level of its weight, selected using gamma variables seeded only by the word. Two texts produce the
same sample with probability equal to their generalised Jaccard similarity: the sum of the minimum
weights divided by the sum of the maximum weights. A fingerprint stores four bytes per sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, octet_length, sequence, size
from xxhash import xxh3_64_intdigest

from leadloom.llm.arrays import (
    to_binary_array,
    find_run_boundaries,
    mix64,
    split_array_by_size,
)

NUM_SAMPLES = 64

_BATCH_BYTES = 3 << 20
_ROWS_PER_STEP = 1024
_TERMS_PER_STEP = 256


def fingerprint_documents(docs_df: DataFrame, samples: int = NUM_SAMPLES) -> DataFrame:
    """Add or replace the binary ``fingerprint`` column, computed from each row's full ``text``.

    Rows are processed independently, and identical texts get identical fingerprints. Null, empty
    and blank texts get an all-zero fingerprint, so they match only each other.
    """
    return docs_df.withColumn(
        "fingerprint", fingerprint_columns("text", samples=samples)[0]
    )


def fingerprint_columns(*text_cols: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Return an array with one fingerprint per text column. Shared words are sampled only once."""

    @arrow_udf("array<binary>")
    def weighted_minhash_udf(rows: pa.Array) -> pa.Array:
        signatures = []
        for start in range(0, len(rows), _ROWS_PER_STEP):
            batch = (
                rows.slice(start, _ROWS_PER_STEP)
                .flatten()
                .fill_null("")
                .dictionary_encode()
            )
            chunks = split_array_by_size(batch.dictionary, _BATCH_BYTES)
            signature_lookup = np.concatenate(
                [compute_signatures(chunk, samples) for chunk in chunks]
            )
            signatures.append(signature_lookup[batch.indices.to_numpy()])
        flat = np.concatenate(signatures).ravel()
        values = to_binary_array(flat, np.arange(0, len(flat) + 1, samples))
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(values) // len(rows), values
        )

    return weighted_minhash_udf(array(*text_cols).cast("array<string>"))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    positions = sequence(lit(1), octet_length(left), lit(4))
    matches = F.filter(
        positions, lambda pos: left.substr(pos, lit(4)) == right.substr(pos, lit(4))
    )
    return size(matches) / size(positions)


def compute_signatures(texts: pa.Array, samples: int = NUM_SAMPLES) -> np.ndarray:
    """Return one row of 32-bit samples for each non-null text."""
    tokenized = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = tokenized.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_ids = words.indices.to_numpy()
    text_ids = np.repeat(np.arange(len(texts)), tokenized.value_lengths().to_numpy())
    text_word_pairs, weights = np.unique(
        (text_ids << 32 | word_ids)[(vocabulary != b"")[word_ids]], return_counts=True
    )

    terms = pa.array(weights << 32 | text_word_pairs & 0xFFFFFFFF).dictionary_encode()
    term_ids = terms.indices.to_numpy()
    unique_terms = terms.dictionary.to_numpy()
    weighted_hashes = np.empty((len(unique_terms), samples), np.uint64)
    for start in range(0, len(unique_terms), _TERMS_PER_STEP):
        batch = unique_terms[start : start + _TERMS_PER_STEP]
        weighted_hashes[start : start + len(batch)] = _compute_weighted_hashes(
            word_hashes[batch & 0xFFFFFFFF], batch >> 32, samples
        )

    signatures = np.zeros((len(texts), samples), "<u4")
    bounds = find_run_boundaries(text_word_pairs >> 32)
    for start, end in zip(bounds, bounds[1:]):
        signatures[text_word_pairs[start] >> 32] = (
            weighted_hashes.take(term_ids[start:end], 0).min(0) & 0xFFFFFFFF
        )
    return signatures


def _compute_weighted_hashes(
    word_hashes: np.ndarray, weights: np.ndarray, samples: int
) -> np.ndarray:
    """Return a packed 64-bit value for each weighted word and sample.

    The high 32 bits hold a score and the low 32 bits a hash of the word and its level. Positive
    floats sort like their bit patterns, so one integer minimum selects the lowest-scoring sample.
    """
    seeds = mix64(np.arange(1, 5 * samples // 2 + 2, dtype=np.uint64))
    random_bits = mix64(word_hashes[:, None] ^ seeds).view(np.uint32)[:, : 5 * samples]
    uniform = ((random_bits >> 9).view(np.int32).astype(np.float32) + 0.5) * 2**-23
    u1, u2, u3, u4, phase = np.split(uniform, 5, axis=1)
    # Each is the sum of two exponential variables, and therefore follows Gamma(2, 1).
    spacing = -np.log(u1 * u2)
    scale = -np.log(u3 * u4)
    level = np.floor(np.log(weights, dtype=np.float32)[:, None] / spacing + phase)
    score = scale * np.exp(-spacing * (level - phase + 1))
    sample = (word_hashes >> 32).astype(np.uint32)[:, None] + level.astype(
        np.int32
    ).view(np.uint32)
    return score.view(np.uint32).astype(np.uint64) << 32 | sample
