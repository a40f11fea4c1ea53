"""Test the CLI, including the daily pipeline end to end."""

import json
from datetime import datetime

import pytest

from subtide.cli import main
from subtide.sources import tables
from subtide.sources.csv_files import read_csv
from tests import small_shop
from tests.support import assert_matches_csv, parse_rows, write_table, write_tables


@pytest.fixture
def subtide(spark, tmp_path, capsys):
    """Provide a CLI runner that returns the parsed JSON output, or stderr for an expected failure.

    `{dir}` in a command expands to a directory containing the `small_shop` inputs.
    """
    (tmp_path / "feed.csv").write_text(small_shop.FEED_CSV)
    write_tables(tmp_path / "raw", small_shop.RAW_ROWS)
    for activity in tables.ACTIVITIES:
        rows = parse_rows(activity.stored, small_shop.RAW_ROWS[activity.stored])
        incoming_rows = [
            (*row, arrival_id, datetime(2024, 2, 4))
            for arrival_id, row in enumerate(rows)
        ]
        write_table(
            tmp_path / "inbox" / f"{activity.incoming.name}.parquet" / "1.parquet",
            activity.incoming,
            incoming_rows,
        )

    def run(command, *extra_args, status=0):
        assert main([*command.format(dir=tmp_path).split(), *extra_args]) == status
        captured = capsys.readouterr()
        return captured.err if status else json.loads(captured.out or "null")

    return run


def test_daily_pipeline_runs_end_to_end_and_is_idempotent(spark, subtide):
    command = """run --warehouse {dir}/w --feed {dir}/feed.csv --inbox {dir}/inbox --export-dir {dir}/out
        --run-day 2024-02-04 --lookback-days all --days-back 2 --grain day"""
    first_run = subtide(command)
    assert first_run["row_counts"]["customers"]["raw_users"] == 5
    assert first_run["row_counts"]["activity"] == {
        "raw_events": 7,
        "raw_invoices": 5,
        "raw_tickets": 3,
    }
    assert first_run["row_counts"]["bi_report"]["user_daily"] == 15

    second_run = subtide(command)
    assert {
        *second_run["row_counts"]["customers"].values(),
        *second_run["row_counts"]["activity"].values(),
    } == {0}
    for stage in ("attributes", "analytics", "bi_report"):
        assert second_run["row_counts"][stage] == first_run["row_counts"][stage]
    exported_df = read_csv(
        spark, second_run["exports"]["bi_report_kpi_daily"], tables.KPI_DAILY.schema
    )
    assert_matches_csv(exported_df, small_shop.KPI_DAILY)


def test_daily_pipeline_stops_at_first_failed_stage(subtide, tmp_path):
    (tmp_path / "feed.csv").write_text("customer_id\nc1\n")
    command = "run --warehouse {dir}/w --feed {dir}/feed.csv --inbox {dir}/inbox --export-dir {dir}/out"
    assert "missing required columns: churned, industry" in subtide(
        command, "--run-day=2024-02-04", status=1
    )
    assert not (tmp_path / "out").exists()


def test_each_job_runs_as_subcommand(subtide):
    def run_job(command):
        return subtide(command + " --warehouse {dir}/w")

    assert run_job("validate-feed --feed {dir}/feed.csv") == {}
    assert run_job("load-feed --feed {dir}/feed.csv --strict")["raw_plans"] == 2
    assert (
        run_job("refresh-attributes --feed {dir}/feed.csv --run-time 2024-02-04T12:00")
        == 5
    )
    assert run_job("ingest --inbox {dir}/inbox --run-day 2024-01-30")["raw_events"] == 2
    assert run_job("append --inbox {dir}/inbox --kind tickets") == 3
    assert run_job("merge --inbox {dir}/inbox --kind invoices") == 5
    assert run_job("build-analytics --no-rebuild")["fact_daily_activity"] == 1
    assert run_job("refresh-activity --inbox {dir}/inbox") == 5
    assert run_job("compact raw.raw_events") == 1
    assert run_job("list-superseded --keep-releases 1")
    assert run_job("bill --run-day 2024-02-04 --lookback-days 0") == 5
    assert run_job("build-churn-summary") == 5
    assert run_job("build-bi --run-day 2024-02-04")["subscription_monthly"] == 4
    assert len(run_job("export --export-dir {dir}/out --user-daily")) == 4


def test_query_and_sql_commands_read_adopted_and_streamed_tables(
    spark, subtide, tmp_path
):
    subtide("adopt --warehouse {dir}/w --location {dir}/raw")
    subtide("stream tickets --warehouse {dir}/w --inbox {dir}/inbox")
    statement = "SELECT region, count(*) AS n FROM live_tickets JOIN raw_users USING (user_id) GROUP BY region"
    subtide("sql --warehouse {dir}/w --csv {dir}/regions", statement)
    assert_matches_csv(read_csv(spark, str(tmp_path / "regions")), "NA,2\nEU,1")

    period_args = ["--set=start=2024-02-10", "--set=as_of=2024-03-05"]
    subtide(
        "query billing_schedule --location {dir}/w --parquet {dir}/due", *period_args
    )
    assert spark.read.parquet(str(tmp_path / "due")).count() == 8
    assert "it takes: start, as_of" in subtide(
        "query billing_schedule --location {dir}/w --set day=1", status=1
    )
