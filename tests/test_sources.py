"""Tests for CSV exports, the partitioned event store, quarantine directories, keyed tables and scratch space."""

from __future__ import annotations

import gzip
import json
import random
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import octet_length, raise_error, spark_partition_id, when
from pyspark.sql.types import StructType

from paycanon.adapters import TRANSFERS, Registry
from paycanon.errors import FeedError, JobError
from paycanon.operators import intake
from paycanon.operators.rejections import revalidate_records
from paycanon.plans.ingest import IngestPaths, ingest
from paycanon.plans.maintenance import revalidate
from paycanon.schema import EVENT, STORED_EVENT
from paycanon.session import temporary_defaults, apply_performance_defaults
from paycanon.sources import json_arrays, quarantine, scratch
from paycanon.sources.feeds import read_feeds, write_feed
from paycanon.sources.filesystem import require_disjoint_paths
from paycanon.sources.keyed_table import KeyedTable
from paycanon.sources.quarantine import (
    add_runs,
    add_runs_as_arrays,
    read_quarantine,
    write_run,
)
from paycanon.sources.store import EventStore
from tests.builders import (
    NOW,
    event,
    events,
    make_feed_df,
    snapshot_files,
    make_df,
    record,
    make_quarantine_df,
    collect_rows,
    string_schema,
    transfer,
    utc,
    collect_sorted_values,
    write_csv,
    write_parquet,
)

TRANSFERS_REGISTRY = Registry((TRANSFERS,))

EDGE_CASE_MEMOS = [
    "a,b",
    '"',
    '""',
    'say "hi"',
    "c:\\",
    '\\"',
    "1\n2",
    "1\r\n2",
    "1\r2",
    " x ",
    "\t",
    "#",
    "null",
    "🎁" * 30_000,
]
EDGE_CASE_ROWS = [
    transfer(transfer_uuid=memo, memo=memo) for memo in EDGE_CASE_MEMOS
] + [dict.fromkeys(transfer())]


def read_and_validate_exports(spark, feeds_dir: Path):
    return intake.validate_feeds(
        read_feeds(spark, str(feeds_dir), TRANSFERS_REGISTRY), NOW, TRANSFERS_REGISTRY
    )


def assert_round_trip(spark, feeds_dir: Path, expected: list[dict]) -> None:
    actual = [
        json.loads(payload)
        for payload in collect_sorted_values(
            read_and_validate_exports(spark, feeds_dir), "raw_payload"
        )
    ]
    assert len(actual) == len(expected)
    assert [row for row in expected if row not in actual] == []


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_values_round_trip_through_external_csv_writer(
    spark, tmp_path, line_end, encoding
):
    write_csv(
        tmp_path / "transfers.csv",
        *EDGE_CASE_ROWS,
        line_end=line_end,
        encoding=encoding,
    )
    assert_round_trip(spark, tmp_path, EDGE_CASE_ROWS)


def test_values_round_trip_through_write_feed(spark, tmp_path):
    # Synthetic fuzz data: random strings of characters that CSV readers treat specially.
    rng, special_chars = random.Random(9), '",\\\n\r\t \0#a\ufeff\u2028\x1a\x85'
    fuzz_rows = [
        {
            name: "".join(rng.choices(special_chars, k=rng.randint(1, 5)))
            for name in transfer()
        }
        for _ in range(500)
    ]
    write_feed(
        make_feed_df(spark, *EDGE_CASE_ROWS, *fuzz_rows), str(tmp_path / "transfers")
    )
    assert_round_trip(spark, tmp_path, EDGE_CASE_ROWS + fuzz_rows)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "64"})
    drifted_row = dict(
        reversed(transfer(transfer_uuid="TR-2", channel="app").items())
    ) | {"": "nameless"}
    write_csv(tmp_path / "transfers" / "monday [1].csv", transfer())
    write_csv(
        tmp_path / "transfers" / "late" / "tuesday 100%.csv",
        drifted_row,
        line_end="\r\n",
    )
    drifted_row["_c11"] = drifted_row.pop("")
    (tmp_path / "transfers" / "nothing.csv").touch()
    (tmp_path / "transfers" / "nothing.csv.gz").write_bytes(gzip.compress(b""))
    write_csv(
        tmp_path / "transfers" / "_incomplete.csv", transfer(transfer_uuid="TR-3")
    )
    compressed = gzip.compress(
        (tmp_path / "transfers" / "_incomplete.csv").read_bytes()
    )
    (tmp_path / "transfers" / "wednesday.csv.gz").write_bytes(compressed)
    assert_round_trip(
        spark, tmp_path, [transfer(), drifted_row, transfer(transfer_uuid="TR-3")]
    )


def test_reads_very_long_headers_and_values(spark, tmp_path):
    wide_row = transfer(memo="a long story\n\n" * 200_000) | {
        f"a rather long column name {n}": "x" for n in range(700)
    }
    write_csv(tmp_path / "transfers.csv", wide_row, wide_row | {"memo": "short"})
    assert_round_trip(spark, tmp_path, [wide_row, wide_row | {"memo": "short"}])


def test_exports_are_scanned_once_and_not_shuffled(spark, tmp_path):
    write_csv(tmp_path / "transfers" / "1.csv", transfer())
    write_csv(tmp_path / "transfers" / "2.csv", transfer(channel="app"))
    plan = (
        read_and_validate_exports(spark, tmp_path)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("later_memo", ["plain", '"properly, quoted"'])
def test_unclosed_quote_rejects_one_row_and_records_source_file(
    spark, tmp_path, later_memo
):
    # The fourth memo is intentionally malformed.
    memos = ["plain"] * 3 + ['"rent'] + [later_memo] * 96
    rows = [
        transfer(transfer_uuid=str(n), amount="AED 5", memo=memo).values()
        for n, memo in enumerate(memos)
    ]
    (tmp_path / "transfers.csv").write_text(
        "".join(",".join(line) + "\n" for line in [transfer(), *rows])
    )
    validated_df = read_and_validate_exports(spark, tmp_path)
    assert sorted(
        map(
            int,
            collect_sorted_values(intake.select_valid(validated_df), "source_event_id"),
        )
    ) == [0, 1, 2, *range(4, 100)]
    ((error, raw_json),) = collect_sorted_values(
        intake.select_rejected(validated_df), "error_text", "raw_json"
    )
    assert "quote" in error
    assert json.loads(raw_json) == {
        "_malformed_line": ",".join(rows[3]),
        "_file": f"file:{tmp_path}/transfers.csv",
    }


def test_lines_with_wrong_field_count_are_quarantined_intact(spark, tmp_path):
    fields = list(transfer(amount="AED 5").values())
    lines = [transfer(), fields, fields[:-1], [*fields, "spilled over"]]
    (tmp_path / "transfers.csv").write_text(
        "".join(",".join(line) + "\n" for line in lines)
    )
    validated_df = read_and_validate_exports(spark, tmp_path)
    rows = collect_rows(validated_df.select("error_kind", "raw_payload"))
    assert [row["error_kind"] for row in rows] == [None, "unreadable", "unreadable"]
    assert ",".join(lines[-1]) in rows[2]["raw_payload"]
    assert (
        intake.select_valid(
            revalidate_records(intake.select_rejected(validated_df), NOW)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("", "no export"),
        ("a,A\n", "twice"),
        ("x" * 20_000, "header"),
        ('"a\nb\n', "header"),
    ],
)
def test_invalid_exports_raise_feed_error(spark, tmp_path, content, complaint):
    (tmp_path / "transfers.csv").write_text(content)
    with pytest.raises(FeedError, match=complaint):
        ingest(
            spark,
            IngestPaths(str(tmp_path), f"{tmp_path}/store", f"{tmp_path}/quarantine"),
            NOW,
            TRANSFERS_REGISTRY,
        )
    assert list(tmp_path.iterdir()) == [tmp_path / "transfers.csv"]


def test_any_payment_type_round_trips_as_partition_value(spark, tmp_path):
    payment_types = sorted(["", "007", "a/b", "x=%2F *{?}", "Card", "card", "é:"])
    store = EventStore(spark, str(tmp_path / "the store"))
    events_df = events(spark, *(event(payment_type=name) for name in payment_types))
    store.replace(events_df)
    assert collect_sorted_values(store.read(), "payment_type") == payment_types
    assert (
        collect_sorted_values(
            store.read_partitions(store.partitions_of(events_df)), "payment_type"
        )
        == payment_types
    )

    store.replace(events(spark, event("2026-04-21 08:00")))
    assert collect_rows(store.read()) == [event("2026-04-21 08:00")]


def test_store_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("keep")
    store = EventStore(spark, str(tmp_path))
    store.replace(events(spark, event()))
    store.replace(events(spark))
    assert not store.has_rows()
    assert (tmp_path / "_notes.txt").read_text() == "keep"


def test_store_reads_files_containing_partition_columns(spark, tmp_path):
    schema = StructType([*EVENT, *string_schema(["event_date"])])
    row = event(event_date="2026-04-20")
    write_parquet(
        tmp_path / "event_date=2026-04-20" / "payment_type=card" / "0.parquet",
        schema,
        [row],
    )
    store = EventStore(spark, str(tmp_path))
    assert collect_rows(store.read()) == [event()]
    assert revalidate(store).first() == (1, 0)


def test_each_store_file_is_validated_with_its_own_schema(spark, tmp_path):
    def make_schema_with_column(name: str, data_type: str) -> StructType:
        return StructType(
            [
                *(field for field in EVENT if field.name != name),
                *StructType.fromDDL(f"{name} {data_type}"),
            ]
        )

    store = EventStore(spark, str(tmp_path))
    partition_dir = tmp_path / "event_date=2026-04-20" / "payment_type=card"
    store.replace(
        events(spark, *(event(f"2026-04-{day} 08:00") for day in range(11, 21)))
    )
    write_parquet(
        partition_dir / "extra 100%.parquet",
        make_schema_with_column("channel", "string"),
        [event()],
    )
    assert revalidate(store).first() == (10, 1)
    double_amount_rows = [event(amount_minor=5.0), event(amount_minor=5.5)]
    write_parquet(
        partition_dir / "doubles.parquet",
        make_schema_with_column("amount_minor", "double"),
        double_amount_rows,
    )
    write_parquet(
        partition_dir / "lists.parquet",
        make_schema_with_column("fx_rate", "array<int>"),
        [event(fx_rate=[1])],
    )
    assert revalidate(store).first() == (11, 3)


def test_append_rejects_unpartitioned_store(spark, tmp_path):
    write_parquet(tmp_path / "all.parquet", STORED_EVENT, [event()])
    with pytest.raises(JobError, match="flat"):
        EventStore(spark, str(tmp_path)).append(events(spark, event()))


def test_failed_write_leaves_store_unchanged(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    store.replace(events(spark, event()))
    files_before = snapshot_files(store.path)
    source_df = spark.read.parquet(
        write_parquet(tmp_path / "new.parquet", STORED_EVENT, [event(event_id="E2")])
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            source_df.withColumn("currency", raise_error("disk full").cast("string"))
        )
    assert snapshot_files(store.path) == files_before


def test_append_does_not_commit_files_from_crashed_write(spark, tmp_path):
    uncommitted_file = (
        tmp_path
        / "_temporary/0/task_0_0001_m_000000/event_date=2026-04-20/payment_type=card/part.parquet"
    )
    write_parquet(uncommitted_file, STORED_EVENT, [event(event_id="uncommitted")])
    store = EventStore(spark, str(tmp_path))
    store.append(events(spark, event()))
    assert collect_sorted_values(store.read(), "event_id") == ["E1"]


def test_quarantine_runs_accumulate_and_rerun_overwrites_its_output(spark, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")
    assert read_quarantine(spark, quarantine_dir).count() == 0
    earlier_record = record(
        run_ts=utc("2026-04-26 23:04:13"), error_text="two\nlines ☂"
    )
    for run_records in ([earlier_record, earlier_record], [earlier_record], []):
        add_runs(make_quarantine_df(spark, *run_records), quarantine_dir)
    for run_records in (
        [record(), record(squad="transfers")],
        [record(squad="transfers")],
    ):
        write_run(make_quarantine_df(spark, *run_records), quarantine_dir, NOW, {})
    assert sorted(
        str(path.relative_to(quarantine_dir))
        for path in Path(quarantine_dir).glob("*/squad=*")
    ) == [
        "2026-04-26T23-04-13Z/squad=cards",
        "2026-04-27T12-00-00Z/squad=transfers",
    ]
    actual = collect_sorted_values(read_quarantine(spark, quarantine_dir), *record())
    assert actual == [
        tuple(row.values())
        for row in (earlier_record, earlier_record, record(squad="transfers"))
    ]


def test_reads_mixed_quarantine_layouts(spark, tmp_path):
    entry = {"raw": transfer(memo=None), "error": "first\nsecond"}
    line = json.dumps(
        {"raw_json": json.dumps(entry["raw"]), "error_text": entry["error"]}
    )
    files = {
        "2026-04-24T12-00-00Z/transfers.json": json.dumps([entry, entry], indent=2),
        "2026-04-25T12-00-00Z/transfers.json": f"{line}\n{json.dumps(entry)}\n",
        "2026-04-26T12-00-00Z/squad=transfers/part.json": f"{line}\n{line}",
        "run=2026-04-27T12-00-00Z/squad=transfers/part.json": f"{line}\n{line}",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(content)
    actual = collect_sorted_values(
        read_quarantine(spark, str(tmp_path)),
        "run_name",
        "squad",
        "error_text",
        "raw_json",
    )
    assert [(*row[:3], json.loads(row[3])) for row in actual] == [
        (f"2026-04-{day}T12-00-00Z", "transfers", entry["error"], entry["raw"])
        for day in sorted([24, 25, 26, 27] * 2)
    ]
    assert collect_sorted_values(
        read_quarantine(spark, str(tmp_path), latest_only=True), "run_ts"
    ) == [NOW, NOW]


@pytest.mark.parametrize("write", [add_runs, add_runs_as_arrays])
def test_any_squad_name_round_trips_through_quarantine_path(spark, tmp_path, write):
    records = [
        record(squad=squad, raw_json='{"cut')
        for squad in sorted(["", "_x", ".x", "a/b +%20", "é.json"])
    ]
    write(make_quarantine_df(spark, *records), str(tmp_path))
    assert collect_sorted_values(read_quarantine(spark, str(tmp_path)), *record()) == [
        tuple(row.values()) for row in records
    ]


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("cards.json", '[{"error": "x"}, {"err'),
        ("cards.json", "[] x"),
        ("squad=cards/a.json", "{"),
    ],
)
def test_malformed_quarantine_file_raises(spark, tmp_path, name, content):
    (tmp_path / "2026-04-27T12-00-00Z" / name).parent.mkdir(parents=True)
    (tmp_path / "2026-04-27T12-00-00Z" / name).write_text(content)
    with pytest.raises(Exception, match="2026-04-27T12-00-00Z"):
        read_quarantine(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("layout", ["one line", "indented", "lines"])
def test_large_quarantine_file_is_decoded_in_chunks(
    spark, tmp_path, monkeypatch, settings, layout
):
    def decode_with_size_limit(text, element, decode=quarantine.decode_array):
        return when(octet_length(text) < 600_000, decode(text, element))

    monkeypatch.setattr(quarantine, "decode_array", decode_with_size_limit)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # Synthetic error messages containing JSON delimiters and escape characters.
    entries = [
        {"raw": {"n": [n, {}]}, "error": f'{n:05d} "}},{{ ], é\n\\'}
        for n in range(20_000)
    ]
    content = json.dumps(
        entries, indent=2 if layout == "indented" else None, ensure_ascii=False
    )
    (run_dir := tmp_path / "2026-04-27T12-00-00Z").mkdir()
    (run_dir / "cards.json").write_text(
        "\n".join(map(json.dumps, entries)) if layout == "lines" else content
    )
    quarantine_df = read_quarantine(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    rows = collect_sorted_values(quarantine_df, "error_text", "raw_json", "task")
    assert [
        {"raw": json.loads(raw), "error": error} for error, raw, _ in rows
    ] == entries
    assert len({partition_id for *_, partition_id in rows}) > 1


@pytest.mark.parametrize(
    "content",
    [b"[{},]", b"[,{}]", b"[{},,{}]", b"[{},{}", b"[{}][{},{}]", b"[{} {},{}]"],
)
def test_malformed_json_array_is_still_invalid_after_splitting(content):
    # The arrays are synthetic and intentionally malformed.
    with pytest.raises(ValueError):
        list(
            map(json.loads, json_arrays._split_array(bytes([byte]) for byte in content))
        )


def create_keyed_table(spark, path: Path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(path),
        StructType.fromDDL("key BIGINT, value BIGINT"),
        ["key"],
        fan_in=2,
    )


def test_keyed_table_keeps_latest_rows_across_compactions_and_replays(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path)
    expected = {}
    for batch_id in range(9):
        batch = {key: batch_id for key in (batch_id % 3, 10 + batch_id)}
        table.upsert(
            make_df(
                spark, table.schema, [{"key": key, "value": batch_id} for key in batch]
            ),
            batch_id,
        )
        table.upsert(
            make_df(spark, table.schema, [{"key": 0, "value": -1}]), batch_id // 2
        )
        expected |= batch
        assert collect_sorted_values(table.read(), "key", "value") == sorted(
            expected.items()
        )
    assert len(list(tmp_path.iterdir())) - len(table.superseded()) == 2


def test_keyed_table_ignores_uncommitted_batch_and_preserves_previous_run_dirs(
    spark, tmp_path
):
    batch_df = make_df(spark, "key BIGINT, value BIGINT", [{"key": 1, "value": 1}])
    create_keyed_table(spark, tmp_path).upsert(batch_df, 0)
    previous_run_files = snapshot_files(tmp_path)
    write_parquet(
        tmp_path / "batches-000000001-000000001" / "part.parquet",
        batch_df.schema,
        [{"key": 2, "value": 2}],
    )

    reopened_table = create_keyed_table(spark, tmp_path)
    for batch_id in range(1, 6):
        assert collect_sorted_values(reopened_table.read(), "key") == [1]
        reopened_table.upsert(batch_df, batch_id)
    assert previous_run_files.items() <= snapshot_files(tmp_path).items()
    assert not (tmp_path / "batches-000000002-000000002").exists()


def test_tracker_removes_only_dirs_it_created(spark, tmp_path):
    tracker = scratch.RunFolderTracker(spark)
    for path in (tmp_path / "new", tmp_path):
        tracker.release(tracker.create(str(path)))
    assert list(tmp_path.iterdir()) == []


def test_job_can_clean_up_all_its_scratch_dirs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "library_folder", lambda _: str(tmp_path))
    existing_df = scratch.materialize(spark.range(2))
    files_before = snapshot_files(tmp_path)
    with scratch.leaving_nothing(spark):
        assert scratch.materialize(existing_df).count() == 2
    assert snapshot_files(tmp_path) == files_before


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert scratch.work_folder(make_fake_session("hdfs:///shared/"), "step").startswith(
        "hdfs:///shared/paycanon/step-"
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch.work_folder(make_fake_session(None), "step")


def test_defaults_do_not_override_user_config(spark, settings):
    user_key = "spark.sql.codegen.hugeMethodLimit"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    settings({user_key: "9000"})
    with temporary_defaults(
        apply_performance_defaults(spark), {user_key: "1", unset_key: "5"}
    ):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("9000", "5")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == ("9000", None)


def test_temporary_default_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with temporary_defaults(spark, {key: "5"}):
            stack.enter_context(temporary_defaults(spark, {key: "5"}))
        assert spark.conf.get(key, None) == "5"
    assert spark.conf.get(key, None) is None


def test_output_path_must_not_overlap_source(spark, tmp_path):
    require_disjoint_paths(spark, f"{tmp_path}/v1", f"{tmp_path}/v10")
    for target in (
        f"file:{tmp_path}/v1/",
        f"{tmp_path}/v1/v2",
        f"{tmp_path}/v2/../v1",
        str(tmp_path),
    ):
        with pytest.raises(JobError):
            require_disjoint_paths(spark, f"{tmp_path}/v1", target)
