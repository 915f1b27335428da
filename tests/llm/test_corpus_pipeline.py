from collections import Counter

import numpy as np

import corpus_pipeline
from leadloom.workspace import materialize
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_input_table,
    load_test_tokenizer,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_docs = [(n, generate_text(n, 200)) for n in range(100, 130)]
    duplicates = [
        (200, generate_text(100, 200).replace(" ", "\n ")),
        (201, generate_text(101, 200).upper()),
    ]
    docs_df = documents(
        spark,
        [*make_edge_case_documents(), *clean_docs, *duplicates, (202, "404 ... 500")],
    )
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())

    lang_filtered, exact_deduped, near_deduped, mixed, _ = (
        Counter(r.doc_id for r in rows) for rows in stage_outputs
    )
    assert near_deduped == Counter([-7, 1, 5, 6, 6, None, *range(100, 130)])
    assert exact_deduped == near_deduped + Counter([201])
    assert lang_filtered == exact_deduped + Counter([1, 200, None, 2**62])
    assert mixed != near_deduped and all(
        count <= 3 * near_deduped[doc_id] for doc_id, count in mixed.items()
    )
    assert {row.key for row in stage_outputs[3]} == {"extra"}

    encodings = load_test_tokenizer().encode_batch(
        [row.text for row in stage_outputs[3]], add_special_tokens=False
    )
    expected_tokens = [token for encoding in encodings for token in [*encoding.ids, 0]]
    packed_tokens = np.frombuffer(b"".join(row.ids for row in stage_outputs[4]), "<u4")
    assert Counter(packed_tokens.tolist()) == Counter(expected_tokens)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    corpus_pipeline.main(
        [write_input_table(documents(spark, []), tmp_path), f"{tmp_path}/packed"]
    )
    assert spark.read.parquet(f"{tmp_path}/packed").collect() == []
