from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tailwake.operators.common.sizing import create_empty_df, materialize_summary
from tailwake.runtime.actions import run_concurrently
from tailwake.runtime.folders import Folder
from tailwake.runtime.workspace import (
    materialize,
    materialize_with_cleanup,
    drop_scratch_tables,
    get_shared_folder,
)
from tailwake.sources import schemas
from tailwake.sources.files import read_lines, write_lines, write_named_files
from tailwake.sources.stores import AppendTable, KeyedTable
from tailwake.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.awkward import START_TIME, message
from tests.support import (
    create_df,
    collect_sorted_rows,
    list_scratch_tables,
    settings,
    stages_run,
    write_inputs,
)


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(urlparse(get_shared_folder(spark)).path in file for file in files)


def test_cleanup_drops_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    tables_before = list_scratch_tables(spark)
    result_df = materialize_with_cleanup(
        lambda: materialize(materialize(input_df).filter("id > 0"))
    )
    assert (result_df.count(), len(list_scratch_tables(spark) - tables_before)) == (
        2,
        1,
    )
    drop_scratch_tables(input_df, result_df)
    assert (input_df.count(), list_scratch_tables(spark)) == (3, tables_before)


@pytest.mark.parametrize("limit", [10, 10_000])
def test_summary_is_computed_once_regardless_of_size(spark, limit):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    assert (
        materialize_summary(
            spark.range(500).mapInArrow(count_rows, "id bigint"), limit
        ).count()
        == 500
    )
    assert rows_processed.value == 500


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.store.link./out", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://store")
    try:
        assert Folder(spark, "/out/my files").uri() == "viewfs://store/out/my%20files"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_shared_folder_is_required_for_non_local_sessions():
    def mock_session(master: str, conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(mock_session("yarn", {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    assert (
        get_shared_folder(mock_session("local[2]", {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    assert get_shared_folder(mock_session("local[2]", {})).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session("yarn", {}))


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    appended_counts = [
        table.append(spark.range(n), token)
        for n, token in [(2, "a-1"), (3, "a-2"), (3, "a-2")]
    ]
    assert appended_counts == [2, 3, 0]
    assert table.read().count() == 5
    assert table.read_newest().count() == 3


def test_failed_batch_is_not_committed(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "first")
    assert list(table.batches()) == []
    assert table.append(spark.range(8), "first") == 8


def test_upserts_update_insert_and_delete(spark, tmp_path):
    schema = "key string, x int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.upsert(create_df(spark, schema, [("a", 1), ("b", 1), ("c", 1)]))
    table.upsert(
        create_df(spark, schema, [("a", None), ("d", 2)]),
        delete=create_df(spark, schema, [("b", 0)]),
    )
    assert collect_sorted_rows(table.read()) == [("a", None), ("c", 1), ("d", 2)]
    assert collect_sorted_rows(
        table.read(keys=create_df(spark, "key string", [("a",), ("b",)]))
    ) == [("a", None)]


def test_upsert_keeps_highest_version_across_snapshots(spark, tmp_path):
    schema = "key string, version int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["version"], snapshot_interval=2
    )
    for batch_id, version in enumerate([5, 9, 3, 1]):
        table.upsert(
            create_df(spark, schema, [("a", version), (f"k{batch_id}", 0)]),
            f"t{batch_id}",
        )
    table.upsert(create_df(spark, schema, [("replayed", 0)]), "t1")

    assert collect_sorted_rows(table.read()) == [
        ("a", 9),
        *((f"k{n}", 0) for n in range(4)),
    ]
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(folders) == 2
    assert min(folders).endswith("snapshot")


def test_publish_appends_messages_with_increasing_offsets(spark, tmp_path):
    write_inputs(tmp_path, shipment_messages=[message(40, b"earlier")])
    topic = FolderTopic(spark, f"{tmp_path}/shipment_messages.parquet")
    for values in ([b"a", b"b", b"c"], [], [b"d", b"e"]):
        messages_df = create_df(
            spark, "msg_value binary", [(value,) for value in values]
        )
        assert topic.publish(messages_df) == len(values)

    stored_rows = collect_sorted_rows(topic.read().select("msg_offset", "msg_value"))
    assert [value for _, value in stored_rows] == [
        b"earlier",
        b"a",
        b"b",
        b"c",
        b"d",
        b"e",
    ]
    assert len({offset for offset, _ in stored_rows}) == 6


def test_open_topic_parses_kafka_and_folder_addresses(spark, tmp_path):
    kafka = open_topic(spark, "kafka://one:9092,two:9092/parcels")
    assert (type(kafka), kafka.brokers, kafka.name) == (
        KafkaTopic,
        "one:9092,two:9092",
        "parcels",
    )
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)


def test_kafka_topic_uses_connector_schema_and_options(spark, monkeypatch):
    schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    records_df = create_df(spark, schema, [(b"{}", "parcels", 2, 7, START_TIME)])
    calls = []

    def mock_load(_, **options):
        calls.append(options)
        return records_df

    def mock_save(writer, **options):
        calls.append((options, [row.asDict() for row in writer._df.collect()]))

    monkeypatch.setattr(type(spark.readStream), "load", mock_load)
    monkeypatch.setattr(type(records_df.write), "save", mock_save)
    topic = KafkaTopic(spark, "one:9092", "parcels")
    envelopes_df = topic.stream(maxOffsetsPerTrigger="9")
    assert envelopes_df.dtypes == create_empty_df(spark, schemas.ENVELOPE_SCHEMA).dtypes
    assert envelopes_df.first()[:4] == (7, 2, "parcels", b"{}")
    assert topic.publish(envelopes_df) == 1

    common_options = {"format": "kafka", "kafka.bootstrap.servers": "one:9092"}
    read_options = {
        "subscribe": "parcels",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }
    write_options = {"topic": "parcels", "mode": "append"}
    assert calls == [
        common_options | read_options,
        (common_options | write_options, [{"value": b"{}"}]),
    ]


def test_write_named_files_returns_invalid_filenames(spark, tmp_path):
    rows = [
        ("a.ttl", "é\r\n"),
        ("x" * 255, "fits"),
        ("é" * 128, "too long"),
        ("../up", "escapes"),
    ]
    df = create_df(spark, "name string, text string", rows)
    rejected_df = write_named_files(df, "name", "text", str(tmp_path / "my files"))

    assert collect_sorted_rows(rejected_df) == [("../up",), ("é" * 128,)]
    written_files = {
        file.name: file.read_bytes().decode()
        for file in (tmp_path / "my files").iterdir()
    }
    assert written_files == dict(rows[:2])


def test_write_lines_overwrites_existing_output(spark, tmp_path):
    for lines in ([("old",)], [("new line",), ("second\x85",)]):
        write_lines(create_df(spark, "line string", lines), str(tmp_path / "dump"))
    assert collect_sorted_rows(read_lines(spark, str(tmp_path / "dump"))) == lines


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_topic_files_have_contiguous_offsets_and_zstd_compression(spark, tmp_path):
    df = spark.range(200_000).selectExpr("id * 7919 % 200000 AS turn")
    df = df.selectExpr("turn", "binary(string(turn)) AS msg_value")
    assert FolderTopic(spark, str(tmp_path)).publish(df, order=["turn"]) == 200_000

    files = [pq.ParquetFile(path) for path in tmp_path.glob("*/*.parquet")]
    assert len(files) > 1
    for file in files:
        columns = file.read(["msg_offset", "msg_value"]).to_pydict()
        offsets = columns["msg_offset"]
        assert offsets[-1] - offsets[0] + 1 == len(offsets)
        assert offsets == sorted(set(offsets)) == list(map(int, columns["msg_value"]))
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_publish_scans_rows_only_to_materialize_count_and_repartition(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 7).selectExpr(
        "id", "binary(string(id)) AS msg_value"
    )
    one_task_per_file = {"spark.sql.files.openCostInBytes": "1g"}
    with settings(spark, one_task_per_file), stages_run(spark) as stages:
        assert FolderTopic(spark, str(tmp_path)).publish(df, order=["id"]) == 50_000
    assert stages.count(7) == 3


def test_publish_orders_null_duplicate_and_extreme_sort_keys(spark, tmp_path):
    timestamps_sql = "array(null, timestamp'0001-01-01', timestamp'2025-03-07', timestamp'+12345-01-01')"
    df = spark.range(0, 120_000, 1, 3).selectExpr(
        f"{timestamps_sql}[int(id % 4)] AS at", "binary(string(id)) AS msg_value"
    )
    topic = FolderTopic(spark, str(tmp_path))
    assert topic.publish(df, order=["at"]) == 120_000
    published_rows = collect_sorted_rows(
        topic.read().selectExpr("msg_offset", "int(string(msg_value))")
    )
    assert published_rows == list(
        enumerate(sorted(range(120_000), key=lambda n: n % 4))
    )
