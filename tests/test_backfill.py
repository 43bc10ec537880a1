"""End-to-end tests for the upload jobs. All contacts are synthetic."""

import json
import math
from collections import Counter
from dataclasses import replace

import pytest

from profilecast import cli
from profilecast.delivery.resuming import table_digest
from profilecast.plans.dry_run import dry_run_csv, read_dry_run_rows
from profilecast.portable_sql import load_portable_sql
from profilecast.sources.tables import read_upload_rows
from profilecast.uploads.contacts import upsert_contacts, read_contacts
from profilecast.uploads.queries import profile_attributes_direct, trial_upload_sample
from tests.support.datasets import on_every_dataset
from tests.support.expected import (
    assert_matches_sql,
    bag,
    fetch_sql_rows,
)

CONTACTS_CSV = """\
phone,external_id,email,is_marketing,applied_business,memo
01000000001,007, a@example.com ,f,"[kdt, hh]",ignored
010-1,,b@example.com,,sc,
01000000003,NA, ,true,,
"""


@pytest.fixture
def contacts(tmp_path):
    path = tmp_path / "inbox" / "contacts.csv"
    path.parent.mkdir()
    path.write_text(CONTACTS_CSV)
    return path


def test_in_memory_table_digest_depends_on_content(spark):
    base_df, same_df, different_df = (
        spark.sql(f"SELECT map('brand', '{x}') AS properties") for x in "aab"
    )
    assert table_digest(base_df) == table_digest(same_df) != table_digest(different_df)


def test_partitioned_table_digest_covers_all_files(spark, tmp_path):
    def append_and_digest(day):
        spark.sql(f"SELECT 1 AS id, '{day}' AS day").write.parquet(
            str(tmp_path), "append", "day"
        )
        return table_digest(spark.read.parquet(str(tmp_path)))

    assert (
        append_and_digest("a:b [1]")
        != append_and_digest("{2}")
        == table_digest(spark.read.parquet(str(tmp_path)))
    )


def test_dry_run_report_reflects_current_csv_content(contacts, folder, capsys):
    assert dry_run_csv(str(contacts), folder, batch_size=1).collect() == [(3, 2, 1, 1)]
    rows = sorted(read_dry_run_rows(folder).drop("record").collect())
    assert rows == [(1, 1, False, True), (2, 2, True, True), (3, None, False, False)]
    assert sorted(folder.read("preview").collect())[0] == (
        1,
        '["kdt","hh"]',
        None,
        None,
        None,
    )

    contacts.write_text("email\n" + "a\n" * 6)
    assert cli.main(["preview", str(contacts), "--output", folder.root]) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["rows_rejected"] == 0
    expected = [
        (row_no, '{"email":"a"}', 1, False, row_no <= 5) for row_no in range(1, 7)
    ]
    assert sorted(read_dry_run_rows(folder).collect()) == expected


def test_incremental_upserts_match_full_merge_and_are_idempotent(
    spark, awkward_dir, folder
):
    upload_df = read_upload_rows(spark, awkward_dir)
    load_filters = {1: "row_no < 0", 2: "row_no BETWEEN 0 AND 1e14", 3: "row_no > 1e14"}
    for load_no in (1, 2, 2, 3):
        upsert_contacts(upload_df.filter(load_filters[load_no]), folder, load_no)
    assert_matches_sql(
        read_contacts(folder), awkward_dir, load_portable_sql("merge_sparse_records")
    )


@on_every_dataset
def test_trial_sample_is_stratified_by_business(spark, data_dir):
    records = fetch_sql_rows(
        data_dir,
        "SELECT business, row_no, record FROM clean_upload_fields NATURAL JOIN attribute_records",
        uses="clean_upload_fields, attribute_records",
    )
    sample = trial_upload_sample(spark, data_dir).collect()
    assert bag(sample) <= bag(records)
    counts = Counter(business for business, *_ in records)
    assert Counter(r.business for r in sample) == {
        b: math.ceil(n / 100) for b, n in counts.items()
    }


def test_cli_upload_requires_token(contacts, folder, monkeypatch, capsys):
    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    base_url = "https://api.example.com"
    with pytest.raises(SystemExit):
        cli.main(
            ["upload", str(contacts), "--state", folder.root, "--base-url", base_url]
        )
    assert cli.TOKEN_ENV_VAR in capsys.readouterr().err
    assert not folder.exists("")


def test_cli_exit_code_reports_success_or_failure(contacts, folder, capsys):
    assert (
        cli.main(["upload", str(contacts), "--state", folder.path("one"), "--dry-run"])
        == 0
    )
    assert json.loads(capsys.readouterr().out)["delivered"] == 2
    assert not folder.exists("one/ledger")
    assert cli.main(["progress", "--state", folder.path("one/dry_run")]) == 0
    assert json.loads(capsys.readouterr().out)["unsent"] == 0
    assert cli.main(["replay", "--state", folder.path("one"), "--dry-run"]) == 0

    inbox = contacts.parent
    (inbox / "broken.csv").write_text('email\n"open')
    assert (
        cli.main(
            ["upload-files", str(inbox), "--state", folder.path("all"), "--dry-run"]
        )
        == 1
    )


def test_cli_wave_size_is_configurable(contacts, folder):
    options = [
        "--state",
        folder.root,
        "--dry-run",
        "--batch-size",
        "1",
        "--wave-batches",
        "1",
    ]
    assert cli.main(["upload", str(contacts), *options]) == 0
    assert folder.child("dry_run/batches").partitions("wave") == ["wave=0", "wave=1"]


def test_cli_rebuilds_tables_and_writes_report(awkward_dir, folder):
    rebuild_args = [
        "--tables",
        awkward_dir,
        "--warehouse",
        folder.root,
        "--as-of",
        "2025-10-28",
    ]
    assert cli.main(["rebuild", *rebuild_args, "--export", folder.path("csv")]) == 0
    query = "audits.inputs.source_orphans"
    assert (
        cli.main(["report", query, "--tables", awkward_dir, "--output", folder.root])
        == 0
    )
    assert all(
        map(folder.is_complete, ["user_business", "profile", "csv", "source_orphans"])
    )
