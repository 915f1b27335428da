from leadloom.llm.documents import document_key, filter_documents_by_keys
from leadloom.workspace import materialize
from tests.llm.support import documents, make_edge_case_documents, rows_equal
from tests.support import settings


def test_filter_by_keys_returns_one_full_row_per_key_and_shuffles_text_once(
    spark, capsys
):
    docs_df = materialize(
        documents(spark, make_edge_case_documents()).selectExpr(
            "*", "map(1, 2) AS `odd.name`"
        )
    )
    keys_df = materialize(
        docs_df.filter("doc_id = 1 OR doc_id IS NULL").select(document_key())
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = filter_documents_by_keys(docs_df, keys_df)
        filtered_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert filtered_df.columns == docs_df.columns
    expected = {pair for pair in make_edge_case_documents() if pair[0] in (1, None)}
    assert rows_equal(filtered_df.select("doc_id", "text").collect(), expected)
