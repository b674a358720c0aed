import csv
import io
import random
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from drivegauge.functions.parsing import NULL_TOKENS
from drivegauge.plans.datasets import run_csv_ingest
from drivegauge.queries import inputs
from drivegauge.schema import TYPED_SCHEMA
from drivegauge.session import session_settings
from drivegauge.sources import scratch, tables, uploads
from drivegauge.sources.feed import UnreadableRowIdWarning, read_feed
from drivegauge.sources.increments import SNAPSHOT_EVERY, AppendTable, UpsertTable
from drivegauge.sources.tables import (
    read_csv,
    read_table,
    create_local_dataframe,
    write_table,
)
from drivegauge.sources.uploads import UploadFolder, UploadTable
from tests.support import (
    NO_SUCCESS_MARKER_CONF,
    assert_same_rows,
    records,
    make_typed_df,
    values,
)


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    # Synthetic strings that stress CSV quoting, escaping and encoding.
    rng = random.Random(1)
    tokens = [*"\"',\\\n\r\t #aé😀\0\ufeff", '""', "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)]
    texts += [*tokens, "x" * 100_000]
    df = make_typed_df(spark, [{"run_id": text, "soc_model": text} for text in texts])
    df = df.select("run_id", "row_id", "soc_model")
    write_table(df, tmp_path / "export", "csv")
    assert_same_rows(read_csv(spark, tmp_path / "export", TYPED_SCHEMA), df)


def test_csv_round_trip_preserves_numbers_and_timestamps(spark, tmp_path):
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -16777215.0, None]
    timestamps = [
        datetime(year, 10, 10, 2, 30, 0, 999999, UTC) for year in (1, 1582, 1969, 9999)
    ]
    timestamps.append(None)
    df = make_typed_df(
        spark, [{"read_iops": n, "event_ts": t} for n, t in zip(numbers, timestamps)]
    )
    write_table(df, tmp_path / "export", "csv")
    assert records(
        read_csv(spark, tmp_path / "export", TYPED_SCHEMA), "row_id"
    ) == records(df)


def test_null_tokens_are_read_as_null(spark, tmp_path):
    df = make_typed_df(
        spark, [{"device_id": text} for text in [*NULL_TOKENS, " ", "na"]]
    )
    write_table(df, tmp_path / "export", "csv")
    reloaded_df = read_csv(spark, tmp_path / "export", TYPED_SCHEMA)
    assert values(reloaded_df, "device_id") == [None] * len(NULL_TOKENS) + [" ", "na"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("name", "multi_line"), [('13", matte', None), ("two\nlines", True)]
)
def test_csv_is_splittable_unless_multi_line_is_enabled(
    spark, tmp_path, line_end, name, multi_line
):
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("name", "n"), *[(name, 1)] * 3000]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv(spark, tmp_path, multi_line=multi_line)
        rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert [(row.name, row.n) for row in rows] == [(name, "1")] * 3000
    assert (len({row.task for row in rows}) == 1) == bool(multi_line)


@pytest.mark.parametrize("multi_line", ["false", "true"])
@pytest.mark.parametrize(
    ("line", "fault"), [('"a,1', "Unclosed quote"), ("a,1,2", "Too many fields")]
)
def test_malformed_record_raises_instead_of_losing_data(
    spark, tmp_path, multi_line, line, fault
):
    # The malformed lines are synthetic test data.
    (tmp_path / "feed.csv").write_text(
        "\n".join(["name,n", "a,1", line, *["a,1"] * 98])
    )
    with session_settings(spark, {tables.MULTI_LINE_SETTING: multi_line}):
        with pytest.raises(Exception, match=f"{fault}.*feed.csv"):
            read_csv(spark, tmp_path).count()


def test_short_record_is_padded_with_nulls(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('name,n\n"a,b"\n13" wide,2\n')
    assert read_csv(spark, tmp_path).collect() == [("a,b", None), ('13" wide', "2")]


def test_csv_export_respects_rows_per_file_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CSV_ROWS_PER_FILE", 10)
    write_table(
        spark.range(30, numPartitions=1).select(F.lit("a\rb")),
        tmp_path / "export",
        "csv",
    )
    reloaded_df = read_csv(spark, tmp_path / "export")
    assert (len(reloaded_df.inputFiles()), reloaded_df.collect()) == (
        3,
        [("a\rb",)] * 30,
    )


def test_unparseable_row_ids_warn_and_sort_last(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("row_id,device_id\nERR,c\n7,b\n,d\n2,a\n")
    with pytest.warns(UnreadableRowIdWarning, match="2 rows"):
        feed_df = read_feed(spark, tmp_path)
    assert sorted(feed_df.collect()) == [(2, "a"), (7, "b"), (8, "c"), (10, "d")]


def test_csv_export_is_readable_by_stdlib_csv(spark, tmp_path):
    name = 'Slate 13", matte\\'
    write_table(
        make_typed_df(spark, [{"device_name": name}]).coalesce(1),
        tmp_path / "a/b",
        "csv",
    )
    [part_path] = (tmp_path / "a/b").glob("*.csv")
    with part_path.open(newline="") as file:
        assert [row["device_name"] for row in csv.DictReader(file)] == [name]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_table_overwrites_previous_export(spark, tmp_path, file_format):
    write_table(spark.range(100), tmp_path / "export", file_format)
    write_table(spark.range(3), tmp_path / "export", file_format)
    assert read_table(spark, tmp_path / "export").count() == 3


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), tmp_path / target)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_table_does_not_overwrite_its_input(spark, tmp_path):
    write_table(spark.range(3), tmp_path / "my table")
    with pytest.raises(FileExistsError, match="is an input"):
        write_table(read_table(spark, tmp_path / "my table"), tmp_path / "my table")
    assert read_table(spark, tmp_path / "my table").count() == 3


def test_missing_input_error_includes_path(spark, tmp_path):
    for reader in (read_table, read_csv, UploadFolder):
        with pytest.raises(FileNotFoundError, match="nowhere"):
            reader(spark, tmp_path / "nowhere")


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_temporary_table_is_deleted_without_affecting_other_tables(spark):
    other_df = scratch.materialize(spark.range(2))
    with scratch.temporary(spark.range(1, numPartitions=1)) as temp_df:
        [file] = (Path(urlsplit(uri).path) for uri in temp_df.inputFiles())
        assert file.exists()
    assert not file.parent.exists()
    assert other_df.count() == 2


def test_materialize_result_deletes_intermediate_tables(spark):
    intermediate_files = []

    def compute():
        intermediate_df = scratch.materialize(spark.range(3, numPartitions=1))
        intermediate_files.extend(
            Path(urlsplit(uri).path) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("id > 0")

    assert scratch.materialize_result(compute).count() == 2
    assert [file.exists() for file in intermediate_files] == [False]


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "rows"
        )


def test_upload_folder_matches_upload_table(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(uploads, "LARGE_FILE_BYTES", 50_000)
    uploads_df = inputs.read_uploaded_files(spark, awkward_dir)
    for name, content in uploads_df.collect():
        (tmp_path / name).write_bytes(content.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        folder_source = UploadFolder(spark, tmp_path)
    table_source = UploadTable(uploads_df)
    assert_same_rows(folder_source.readings(), table_source.readings())
    assert_same_rows(folder_source.overlong_lines(), table_source.overlong_lines())
    assert_same_rows(
        folder_source.header_mismatches(), table_source.header_mismatches()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_upload_parsing_matches_stdlib_csv(spark, request, folder):
    uploads_df = inputs.read_uploaded_files(spark, request.getfixturevalue(folder))
    columns = ["run_id", "device_id", "device_name", "soc_model"]
    expected = set()
    for file_name, content in uploads_df.collect():
        reader = csv.DictReader(io.StringIO(content, newline=""))
        while reader.fieldnames == []:
            reader.fieldnames = None
        for row in reader:
            if None not in row:
                fields = [
                    None if row.get(c) in NULL_TOKENS else row.get(c) for c in columns
                ]
                expected.add((file_name, reader.reader.line_num, *fields))
    readings_df = UploadTable(uploads_df).readings()
    assert (
        set(readings_df.select("file_name", "line_no", *columns).collect()) == expected
    )


def test_ingest_quarantines_lines_with_extra_fields(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes(
        b'\nread_iops,device_id\r\n1,"x,y"\r\n\r\n2,b,c\r\nN/A'
    )
    result = run_csv_ingest(spark, tmp_path / "in", tmp_path / "out")
    readings_df = result.readings.select("line_no", "read_iops", "device_id")
    assert sorted(readings_df.collect()) == [(3, 1.0, "x,y"), (6, None, None)]
    assert result.overlong_lines.collect() == [("a.csv", 5, "2,b,c")]


def test_uncommitted_increment_is_ignored_and_overwritten(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(spark.range(2))
    # Simulate a write interrupted after the data files were written but before the commit marker.
    uncommitted_writer = spark.range(10, 20).write.options(**NO_SUCCESS_MARKER_CONF)
    uncommitted_writer.parquet(str(tmp_path / "increment=1"))
    assert table.read().count() == 2
    table.write(spark.range(2, 3))
    assert values(table.read(), "id", "id") == [0, 1, 2]


def test_upsert_keeps_latest_row_and_reads_from_last_snapshot(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "key")
    expected = {}
    for version in range(SNAPSHOT_EVERY + 2):
        key = "first only" if version == 0 else [None, "a", "b"][version % 3]
        table.write(
            create_local_dataframe(spark, [(key, version)], "key string, version int")
        )
        expected[key] = version
        assert dict(table.read().collect()) == expected
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {
        f"increment={SNAPSHOT_EVERY}",
        f"increment={SNAPSHOT_EVERY + 1}",
    }
