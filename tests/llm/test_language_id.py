import math
import zlib
from itertools import product

import pytest

from leadloom.llm.documents import read_table
from leadloom.llm.language_id import (
    document_languages,
    identify_language,
    filter_by_language_score,
    train_model,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    rows_equal,
    write_input_table,
)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 80, lang))
        for lang in SYLLABLES
        for seed in range(100, 110)
    ]
    return train_model(
        make_labelled_df(
            spark, [*rows, (None, "unlabelled"), ("zz", None), ("yy", "12")]
        )
    )


def test_prefers_known_words_and_backs_off_to_ngrams(spark):
    model = train_model(
        make_labelled_df(spark, [("x", "Stone stone, stone mill"), ("y", "mill")])
    )
    feature_names = {
        index: name for name, index in [*model.words.items(), *model.grams.items()]
    }

    def get_features(word):
        return [feature_names[index] for index in model.evidence(word)]

    assert get_features("stone") == ["stone"]
    assert get_features("stones") == [" ston", "stone"]
    assert get_features("hill") == ["ill "]
    assert get_features("atom") == ["to"]
    assert get_features("ame") == ["e "]
    assert get_features("ama") == ["m"]
    assert get_features("ж") == []
    scores = model.log_frequencies[:, model.words["mill"]]
    assert scores.tolist() == pytest.approx([math.log(1 / 4), 0])
    assert model.predict(["MILL", "ж"]).to_pylist() == [
        {"lang_pred": "y", "score": pytest.approx(0.8)},
        {"lang_pred": "x", "score": 0},
    ]


def test_prediction_uses_full_text(model):
    text = f"{generate_text(1, 3000, 'aa')} {generate_text(2, 5000, 'cc')}"
    assert model.languages == ["aa", "bb", "cc"]
    assert model.predict([text])[0]["lang_pred"].as_py() == "cc"


def test_edge_case_rows_and_empty_input(spark, model):
    docs_df = documents(spark, [*make_edge_case_documents(), (9, "12 ... ½ _")])
    rows = identify_language(docs_df, model).collect()
    assert len(rows) == len(make_edge_case_documents()) + 1
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    high_confidence_rows = [row[:2] for row in rows if row.score >= 0.5]
    assert rows_equal(
        filtered_df.select("doc_id", "text").collect(), high_confidence_rows
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "word"), (2, "1")])
    empty_model = train_model(make_labelled_df(spark, []))
    assert {
        (row.lang_pred, row.score)
        for row in identify_language(docs_df, empty_model).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == [1]


def test_training_sample_is_capped_per_language(spark):
    rows = [("x", "".join(word)) for word in product("abcdef", repeat=3)] + [
        ("y", "rare")
    ]
    model = train_model(make_labelled_df(spark, rows), texts_per_language=10)
    assert "rare" in model.words and len(model.words) == 11


def test_duplicate_texts_do_not_shrink_training_sample(spark):
    rows = [("x", "".join(word)) for word in product("abcdef", repeat=3)] + [
        ("x", "copy")
    ] * 20_000
    assert (
        len(train_model(make_labelled_df(spark, rows), texts_per_language=50).words)
        == 50
    )


def test_each_language_keeps_full_vocabulary_regardless_of_others(spark):
    alphabets = {"x": "abcdefghij", "y": "klmnopqrst", "z": "uvwxyz"}
    vocab_by_lang = {
        lang: [*map("".join, product(alphabet, repeat=5))]
        for lang, alphabet in alphabets.items()
    }
    model = train_model(
        make_labelled_df(
            spark, [(lang, " ".join(vocab)) for lang, vocab in vocab_by_lang.items()]
        )
    )
    assert len(model.words) == sum(map(len, vocab_by_lang.values()))
    predictions = model.predict([vocab[-1] for vocab in vocab_by_lang.values()])
    assert predictions.field("lang_pred").to_pylist() == list(vocab_by_lang)


def test_very_long_word_is_learned_only_as_ngrams(spark):
    model = train_model(make_labelled_df(spark, [("x", "ab" * 150_000), ("y", "𐐨c")]))
    assert list(model.words) == ["𐐨c"] and {"ababa", " 𐐨c "} <= model.grams.keys()
    assert model.predict(["ba" * 150_000])[0]["lang_pred"].as_py() == "x"


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, generate_text(n, 30), "leak" if is_held_out(n) else "aa", "s", 0)
        for n in range(20)
    ]
    folder = write_input_table(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), tmp_path)
    actual = sorted(row[:3] for row in document_languages(spark, folder).collect())
    assert actual == [(n, is_held_out(n), "aa") for n in range(20)]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).join(
        read_table(spark, medium_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.98
    )
