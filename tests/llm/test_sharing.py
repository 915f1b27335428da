import pickle
import subprocess
import sys
from types import SimpleNamespace

from leadloom.llm.sharing import broadcast_rows, broadcast_with_code
from leadloom.llm.tokens import Encoder
from tests.llm.support import load_test_tokenizer


def test_broadcast_model_works_without_leadloom_installed(tmp_path):
    fake_spark = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    payload = broadcast_with_code(fake_spark, Encoder(load_test_tokenizer().to_str()))
    script = (
        "import pickle, sys, pyarrow; sys.modules['leadloom'] = None; "
        "print(*pickle.load(sys.stdin.buffer).encode(pyarrow.array(['two words']))[0])"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert (
        list(map(int, stdout.split())) == load_test_tokenizer().encode("two words").ids
    )


def test_broadcast_rows_preserves_types_and_nulls_and_uses_local_scan(spark):
    for rows in ([], [(None, 2**62, 0.5), ("é", None, 3.0)]):
        df = broadcast_rows(spark, rows, "name string, size long, share double")
        assert df.dtypes == [
            ("name", "string"),
            ("size", "bigint"),
            ("share", "double"),
        ]
        assert list(map(tuple, df.collect())) == rows
        assert "LocalTableScan" in df._jdf.queryExecution().executedPlan().toString()
