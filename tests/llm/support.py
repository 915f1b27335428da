"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names of the intermediate and output columns that the operators create.
CONFLICTING_COLUMNS = (
    "key row size ids length block digest fingerprint score kept keep_id item offset shard taken "
    "component_id lang_pred sequence_id _salt _range"
).split()

SYLLABLES = {
    "aa": "ka ki ku mo no ra shi ta to yu".split(),
    "bb": "ber der ein gen heit lich sch ung ver zu".split(),
    "cc": "aux é eau elle ment oi ou que tre è".split(),
}


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def make_edge_case_documents():
    """Return (doc_id, text) pairs with nulls, empty and very long texts, duplicate rows and IDs."""
    return [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, generate_text(5, 30_000)),
        (6, generate_text(6, 40)),
        (6, generate_text(7, 40)),
        (None, generate_text(6, 40)),
        (None, generate_text(8, 40)),
        (None, None),
        (
            -7,
            "Zoë’s 🙂 İstanbul\xa0x \u2003y  \n <|endoftext|> it's 12,5\x00 \u3000 日本語 ",
        ),
        (2**62, generate_text(1, 60)),
    ]


def documents(spark, pairs, num_partitions=3):
    """Build a documents DataFrame with extra columns that collide with operator column names."""
    rows = [
        (doc_id, text, "aa" if i % 5 else None, f"s{i % 2}" if i % 3 else None, None)
        for i, (doc_id, text) in enumerate(pairs)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(num_partitions)
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_input_table(df, folder, name="documents"):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def load_test_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def rows_equal(left, right):
    return sorted(map(repr, map(tuple, left))) == sorted(map(repr, map(tuple, right)))
