import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from leadloom.llm import tokens
from leadloom.llm.documents import read_table
from leadloom.llm.token_store import TokenStore, stored_token_ids
from leadloom.llm.tokens import Encoder
from tests.llm.support import (
    documents,
    id_order,
    make_edge_case_documents,
    generate_text,
    load_test_tokenizer,
)

REFERENCE_TOKENIZER = load_test_tokenizer()
ENCODER = Encoder(REFERENCE_TOKENIZER.to_str())
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u3000'sa1.é日🙂<",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


def ids_of(text, library=REFERENCE_TOKENIZER):
    return library.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def expected_store_rows(pairs):
    start = 0
    for doc_id, text in sorted(
        pairs, key=lambda pair: (id_order(pair[0]), pair[1] or "")
    ):
        token_ids = [*ids_of(text), 2]
        yield doc_id, start, np.array(token_ids, "<u4").tobytes()
        start += len(token_ids)


def collect_store_rows(df):
    return [
        (row.doc_id, row.start, bytes(row.ids)) for row in df.orderBy("start").collect()
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == list(map(ids_of, texts))


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    for seed in range(6):
        assert encode_texts(ENCODER, [generate_text(seed, 200)]) == [
            ids_of(generate_text(seed, 200))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = load_test_tokenizer("word_bpe_49k.json")
    texts = ["Two  Words", "", generate_text(1, 50)]
    assert encode_texts(Encoder(tokenizer.to_str()), texts) == [
        ids_of(text, tokenizer) for text in texts
    ]


def test_store_round_trips_edge_case_documents_and_supports_filtered_reads(
    spark, tmp_path
):
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(documents(spark, make_edge_case_documents()), end_id=2, chunk_ids=100)
    # Simulate a partially written file left by a lost executor.
    (tmp_path / "a store/shards/000000-lost.planes").write_bytes(b"torn")
    expected = list(expected_store_rows(make_edge_case_documents()))
    assert collect_store_rows(store.read()) == expected
    filtered_df = store.read(store.documents().filter("doc_id IN (-7, 6)"))
    assert collect_store_rows(filtered_df) == [
        row for row in expected if row[0] in (-7, 6)
    ]
    with pytest.raises(AnalysisException):
        store.write(documents(spark, []), end_id=2)


def test_shard_files_contain_compressed_byte_planes_of_fixed_size_chunks(
    spark, tmp_path
):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, [(1, generate_text(1, 100))]), end_id=2**32 - 1, chunk_ids=64
    )
    token_ids = [*ids_of(generate_text(1, 100)), 2**32 - 1]
    chunks = store.chunks().orderBy("first").collect()
    assert [chunk["first"] for chunk in chunks] == list(range(0, len(token_ids), 64))
    for chunk in chunks:
        data = Path(tmp_path, "shards", chunk.file).read_bytes()[chunk.byte_offset :]
        for plane, size in enumerate(chunk.plane_bytes):
            expected = bytes(
                token_id >> 8 * plane & 255
                for token_id in token_ids[chunk["first"] :][:64]
            )
            assert zstandard.decompress(data[:size]) == expected
            data = data[size:]


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), end_id=2)
    assert store.read().collect() == []


def test_sample_corpus_checksums_match_reference(spark, small_dir):
    pairs = read_table(spark, small_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, start, len(data) // 4, zlib.crc32(data))
        for doc_id, start, data in expected_store_rows(pairs)
    ]
    assert sorted(map(tuple, stored_token_ids(spark, small_dir).collect())) == expected
