import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from leadloom import files
from leadloom.errors import ConfigError
from leadloom.schemas import DATE, LEADS_TABLE_SCHEMA, LONG, STRING, build_schema
from leadloom.sinks.cataloged import CatalogTable
from leadloom.sinks.dated import MAX_OPEN_FILES, DatePartitionedTable
from leadloom.sinks.keyed import KeyedTable
from leadloom.sinks.outputs import to_leads_table
from leadloom.workspace import (
    materialize,
    remove_work_folders,
    scratch_folder,
    get_shared_folder,
)
from tests.support import (
    day,
    executed_plans,
    read_files_under,
    make_df,
    rows_of,
    get_write_input_nodes,
    stopping_at,
)

PARTITIONED_SCHEMA = build_schema(value=STRING, on=DATE)
KEYED_SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture(params=["parquet", "json"])
def dated(spark, tmp_path, request):
    table = DatePartitionedTable(
        spark, str(tmp_path / "table"), PARTITIONED_SCHEMA, "on", request.param
    )
    assert table.read().isEmpty()
    rows = [("one", day(1)), ("two", day(2)), ("three", day(3))]
    table.replace(make_df(spark, rows, PARTITIONED_SCHEMA), [day(1), day(2), day(3)])
    return table


def test_replace_overwrites_or_clears_only_target_partitions(spark, dated):
    original_files = read_files_under(f"{dated.path}/on={day(1)}")
    dated.replace(
        make_df(spark, [("new", day(2))], PARTITIONED_SCHEMA), [day(2), day(3), day(4)]
    )
    assert rows_of(dated.read()) == [("new", day(2)), ("one", day(1))]
    assert rows_of(dated.read([day(2), day(3), day(9)])) == [("new", day(2))]
    assert read_files_under(f"{dated.path}/on={day(1)}") == original_files


def test_failed_write_leaves_table_unchanged(spark, dated):
    original_files = read_files_under(dated.path)
    with pytest.raises(Exception, match="outside the dates being written"):
        dated.replace(
            make_df(spark, [("new", day(2)), ("stray", day(1))], PARTITIONED_SCHEMA),
            [day(2)],
        )
    assert read_files_under(dated.path) == original_files


@pytest.mark.parametrize("count", [1, 2, MAX_OPEN_FILES + 2])
def test_partitioned_write_does_not_sort_input(spark, tmp_path, count):
    table = DatePartitionedTable(
        spark, str(tmp_path / "mixed"), PARTITIONED_SCHEMA, "on", compact=False
    )
    rows = [(f"{n:03}", day(n % count)) for n in range(3 * count)]
    with executed_plans(spark) as plans:
        table.replace(
            make_df(spark, rows, PARTITIONED_SCHEMA).coalesce(1),
            [day(n) for n in range(count)],
        )
    (input_node,) = get_write_input_nodes(plans, "mixed")
    assert input_node != "Sort"
    assert rows_of(table.read()) == rows


@pytest.mark.parametrize("chosen", [None, "0", "5"])
def test_max_concurrent_writers_is_set_for_session_unless_configured(
    spark, tmp_path, chosen
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if chosen:
        session.conf.set(conf_key, chosen)
    table = DatePartitionedTable(session, str(tmp_path), PARTITIONED_SCHEMA, "on")
    df = make_df(session, [("a", day(1))], PARTITIONED_SCHEMA)
    table.replace(df, [day(1)])
    with pytest.raises(Exception, match="outside the dates being written"):
        table.replace(df, [day(2)])
    assert session.conf.get(conf_key) == (chosen or str(MAX_OPEN_FILES))


def test_catalog_table_is_created_and_overwritten_by_partition(spark):
    table = CatalogTable(spark, "default.dated", PARTITIONED_SCHEMA, "on")
    assert table.dates() == []
    rows = [("one", day(1)), ("two", day(2)), ("three", day(3))]
    table.replace(make_df(spark, rows, PARTITIONED_SCHEMA), [day(1), day(2), day(3)])
    table.replace(
        make_df(spark, [("new", day(2))], PARTITIONED_SCHEMA), [day(2), day(3)]
    )
    with pytest.raises(Exception, match="outside the dates being written"):
        table.replace(make_df(spark, [("stray", day(5))], PARTITIONED_SCHEMA), [day(1)])
    assert rows_of(spark.table("dated")) == [("new", day(2)), ("one", day(1))]
    assert rows_of(table.read([day(1)])) == [("one", day(1))]


def test_ndjson_has_one_object_per_line_and_keeps_nulls(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path), PARTITIONED_SCHEMA, "on", "json")
    table.replace(
        make_df(spark, [(None, day(1)), ("a\nb", day(1))], PARTITIONED_SCHEMA).coalesce(
            1
        ),
        [day(1)],
    )
    (part_file,) = tmp_path.glob("on=2025-03-01/*.json")
    objects = [json.loads(line) for line in part_file.read_text().splitlines()]
    assert objects == [{"value": None}, {"value": "a\nb"}]


def test_to_leads_table_applies_schema_and_defaults(spark):
    leads_df = to_leads_table(
        make_df(spark, [("u1", 3)], "analytics_user_id string, sessions int")
    )
    assert leads_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in LEADS_TABLE_SCHEMA
    ]
    assert rows_of(leads_df) == [
        ("u1", "", "", "", 0, None, None, "", "", "", 3, 0, 0.0, "", "", None, "")
    ]


def test_to_leads_table_rejects_null_user_id(spark):
    with pytest.raises(Exception, match="analytics_user_id must not be null"):
        to_leads_table(make_df(spark, [(None,)], "analytics_user_id string")).collect()


def test_upsert_replaces_by_key_is_idempotent_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], fold_every=3)
    expected = {}
    batches = [[("a", 1), ("b", 1)], [("b", None)], [], [("c", 4)], [("a", 5)]]
    for batch_index, rows in enumerate(batches):
        assert table.upsert(make_df(spark, rows, KEYED_SCHEMA), f"batch/{batch_index}")
        expected.update(rows)
        assert dict(table.read().collect()) == expected

    assert not table.upsert(make_df(spark, [("a", 0)], KEYED_SCHEMA), "batch/1")
    assert table.batches() == [f"batch/{batch_index}" for batch_index in range(5)]
    assert rows_of(table.read(make_df(spark, [("a",), ("z",)], "key string"))) == [
        ("a", 5)
    ]
    assert len(get_input_folders(table.read())) == 2


def get_input_folders(df):
    return {Path(file).parent for file in df.inputFiles()}


def test_single_key_batch_reads_writes_and_compacts_only_its_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEYED_SCHEMA, ["key"], bucket_rows=50, fold_every=3
    )
    table.upsert(make_df(spark, [(f"k{n}", 0) for n in range(400)], KEYED_SCHEMA))
    key_df = make_df(spark, [("k7",)], "key string")
    (target_bucket,) = get_input_folders(table.read(key_df))
    other_buckets = get_input_folders(table.read()) - {target_bucket}
    assert len(other_buckets) == 7

    # Corrupt the other buckets so that any attempt to read them fails.
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("data/*/*/*.parquet")
    }
    for path in original_files:
        if path.parent.name != target_bucket.name:
            path.write_bytes(b"unreadable")
    for value, num_folders in [(1, 2), (2, 3), (3, 1)]:
        table.upsert(make_df(spark, [("k7", value)], KEYED_SCHEMA))
        assert rows_of(table.read(key_df)) == [("k7", value)]
        assert [
            folder.name for folder in get_input_folders(table.read()) - other_buckets
        ] == [target_bucket.name] * num_folders
    for path, data in original_files.items():
        path.write_bytes(data)
    assert dict(table.read().collect()) == {f"k{n}": 3 * (n == 7) for n in range(400)}


def test_table_is_rebucketed_as_it_grows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"], bucket_rows=20)
    bucket_counts = []
    for batch_index in range(4):
        table.upsert(
            make_df(
                spark,
                [(f"k{30 * batch_index + n}", n) for n in range(30)],
                KEYED_SCHEMA,
            )
        )
        bucket_counts.append(
            len({folder.name for folder in get_input_folders(table.read())})
        )
    assert bucket_counts == [1, 3, 3, 6]
    assert dict(table.read().collect()) == {f"k{n}": n % 30 for n in range(120)}
    assert rows_of(table.read(make_df(spark, [("k31",)], "key string"))) == [("k31", 1)]


def test_interrupted_upsert_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEYED_SCHEMA, ["key"])
    table.upsert(make_df(spark, [("a", 1)], KEYED_SCHEMA), "first")
    with stopping_at(files, "write_document", call=2):
        table.upsert(
            make_df(spark, [("a", 2), ("b", 2)], KEYED_SCHEMA),
            "second",
            notes={"seen": 2},
        )
    assert (rows_of(table.read()), table.notes()) == ([("a", 1)], {})
    table.upsert(make_df(spark, [], KEYED_SCHEMA), "in between")
    assert table.upsert(make_df(spark, [("a", 3)], KEYED_SCHEMA), "second")
    assert rows_of(table.read()) == [("a", 3)]


def test_materialized_data_is_computed_once_and_deleted_with_scratch_folder(spark):
    with scratch_folder(spark) as scratch:
        materialized_df = materialize(
            spark.range(3).select(expr("uuid()").alias("token")), scratch
        )
        assert materialized_df.collect() == materialized_df.collect()
        assert scratch.startswith(get_shared_folder(spark))
        assert read_files_under(scratch.removeprefix("file:"))
    assert not read_files_under(scratch.removeprefix("file:"))


def test_cleanup_removes_work_folders_but_keeps_shared_folder(spark):
    (materialized_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    remove_work_folders(spark)
    assert not files.exists(spark, materialized_file)
    assert files.exists(spark, get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_shared_folder(cluster_session) == "hdfs:///work"
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
