"""End-to-end CLI tests, from feed exports to published tables."""

from __future__ import annotations

import json
import shlex

import pytest

from paycanon import cli, schema
from paycanon.operators.tokenization import SECRET_ENV_VAR
from paycanon.queries.catalog import QUERIES
from tests.builders import (
    bill,
    card,
    change,
    legacy_event,
    profile,
    transfer,
    write_exports,
    write_parquet,
)

STORE_ARGS = "--store {root}/store"
RUN_ARGS = (
    "--feeds {root}/feeds --quarantine {root}/quarantine --run-time 2026-04-27T12:00"
)
OUTPUT_ARGS = "--output {new}/out"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("platform")
    write_exports(
        base_dir / "feeds", [card(), card(status="VOID")], [transfer()], [bill()]
    )
    write_parquet(
        base_dir / "v1" / "part.parquet", schema.LEGACY_EVENT, [legacy_event()]
    )
    write_parquet(base_dir / "ledger.parquet", schema.LEDGER_ENTRY, [])
    write_parquet(
        base_dir / "profiles.parquet",
        schema.CUSTOMER_PROFILE,
        [profile(1, customer_id="CUST-1")],
    )
    write_parquet(
        base_dir / "changes" / "part.parquet", schema.CHANGE_MESSAGE, [change(1, "{}")]
    )
    (base_dir / "arrays" / "2026-01-01T00-00-00Z").mkdir(parents=True)
    (base_dir / "arrays" / "2026-01-01T00-00-00Z" / "cards.json").write_text(
        json.dumps([{"raw": {}, "error": "x"}])
    )
    assert (
        cli.main(
            shlex.split(f"ingest {STORE_ARGS} {RUN_ARGS}".format(root=base_dir)), spark
        )
        == 0
    )
    return base_dir


@pytest.fixture
def run(spark, root, tmp_path, sample_dir):
    def run_command(command: str) -> int:
        return cli.main(
            shlex.split(command.format(root=root, new=tmp_path, tables=sample_dir)),
            spark,
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        (f"validate {STORE_ARGS}", "|3|0|"),
        (f"health {STORE_ARGS} {RUN_ARGS}", "|3|1|25.0|crit|"),
        (f"merge {STORE_ARGS} {RUN_ARGS}", "|updated|3|"),
        ("upsert --source {root}/store --store {new}/store", "|inserted|3|"),
        (
            f"explore {STORE_ARGS} --squads transfers --days 2026-04-20 2026-04-20 --raw-payload",
            "schoolfees",
        ),
        (f"sql 'SELECT sum(amount_minor) FROM canonical' {STORE_ARGS}", "|349575|"),
        (f"preflight --source {{root}}/v1 {STORE_ARGS}", "|amount|true|0|"),
        (f"migrate --source {{root}}/v1 {OUTPUT_ARGS}", "|cards|2026-01-01|1|1|"),
        (
            f"report {STORE_ARGS} --quarantine {{root}}/quarantine --latest-run {OUTPUT_ARGS}",
            "|1|25.0|",
        ),
        (
            f"snapshot {STORE_ARGS} --quarantine {{root}}/quarantine --squads transfers {OUTPUT_ARGS}",
            "|1|0|0.0|ok|",
        ),
        ("query sample_event_per_squad --source {tables}", "|bill_payments|"),
        (
            "query open_backlog_daily --source {tables} --run-time 2031-01-01T02:00+04:00 --rows 99",
            "|2030-12-01|",
        ),
        (f"sync-replica {STORE_ARGS} {OUTPUT_ARGS}", "|added|3|"),
        (
            f"quarantine-report {STORE_ARGS} --quarantine {{root}}/arrays {OUTPUT_ARGS}",
            "|3|1|25.0|crit|",
        ),
    ],
)
def test_command_prints_expected_output(run, capsys, command, printed):
    assert run(command) == 0
    assert printed in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            f"daily-run --store {{new}}/store {RUN_ARGS} {OUTPUT_ARGS}",
            "out/customer_360/*.parquet",
        ),
        (
            f"backfill --store {{new}}/out {RUN_ARGS} --days 2026-04-20 2026-04-21",
            "out/event_date=2026-04-20",
        ),
        ("export-feeds --source {tables} --feeds {new}", "bill_payments/*.csv"),
        (f"marts {STORE_ARGS} {OUTPUT_ARGS}", "out/capture_latency/*.parquet"),
        (
            f"edition {STORE_ARGS} {OUTPUT_ARGS} --run-time 2026-05-02 --reports overdue_bills",
            "out/2026-05-02/overdue_bills",
        ),
        (f"dedupe {STORE_ARGS} {OUTPUT_ARGS}", "out/event_date=*"),
        (f"refile {STORE_ARGS} {OUTPUT_ARGS}", "out/event_date=*"),
        (f"repair {STORE_ARGS} {OUTPUT_ARGS}", "out/event_date=*"),
        (
            f"alerts {STORE_ARGS} --quarantine {{root}}/quarantine {OUTPUT_ARGS}",
            "out/quarantine_alerts/*.parquet",
        ),
        (
            f"shadow {STORE_ARGS} --source {{root}}/ledger.parquet {OUTPUT_ARGS}",
            "out/business_day=2026-04-20",
        ),
        (
            f"persons {STORE_ARGS} --source {{root}}/profiles.parquet {OUTPUT_ARGS}",
            "out/person_360/*.parquet",
        ),
        (
            f"replay-quarantine --quarantine {{root}}/quarantine {OUTPUT_ARGS}",
            "out/still_rejected/2*/squad=cards",
        ),
        (
            "import-quarantine --source {root}/arrays --quarantine {new}",
            "2026-01-01T00-00-00Z/squad=cards",
        ),
        (
            f"stream-view mirror --source {{root}}/changes {OUTPUT_ARGS}",
            "out/table/*/*.parquet",
        ),
        (
            "stream-ingest --feeds {root}/feeds --store {new}/s --quarantine {new}/q --state {new}/c",
            "s/event_date=*",
        ),
    ],
)
def test_command_writes_expected_files(run, tmp_path, command, written):
    assert run(command) == 0
    assert list(tmp_path.glob(written))


def test_ingest_fails_on_missing_feed(run, caplog):
    assert (
        run(
            f"ingest --store {{new}}/store {RUN_ARGS} --adapter paycanon.adapters.wallet:WALLET"
        )
        == 1
    )
    assert "no export of squad wallet" in caplog.text


def test_tokenization_requires_secret_env_var(run, monkeypatch):
    command = f"tokenize {STORE_ARGS} {OUTPUT_ARGS} --vault {{new}}/vault"
    monkeypatch.delenv(SECRET_ENV_VAR, raising=False)
    assert run(command) == run("query tokenized_event_export --source {tables}") == 1
    # Dummy secret for testing only.
    monkeypatch.setenv(SECRET_ENV_VAR, "not-a-real-secret")
    assert run(command) == 0


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}\n    " in help_text for name in QUERIES)
