from pathlib import Path

import pytest

from spreadscan.cli import main
from spreadscan.jobs.captures import REPORTS
from spreadscan.plans import named_queries
from spreadscan.sinks.catalog import OPPORTUNITIES
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def run(spark, awkward_data, output):
    def run_command(command: str) -> None:
        main(
            [
                *command.format(output=output).split(),
                "--data",
                str(awkward_data),
                "--output",
                output,
            ],
            spark,
        )

    return run_command


def test_queries_command_lists_names_and_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in named_queries().items()
    }


def test_query_command_saves_result(spark, awkward_data, output):
    main(
        [
            "query",
            "--name",
            "latest_rates",
            "--data",
            str(awkward_data),
            "--save",
            output,
        ],
        spark,
    )
    assert_same_rows(spark.read.parquet(output), run_sql("latest_rates", awkward_data))


def test_detect_command_accepts_rate_and_pairs(spark, run, output):
    run("detect --tolerance 1 --rate 1400 --pairs bithumb/binance")
    stored_df = OPPORTUNITIES.at(spark, output).read()
    assert set(collect_sorted_rows(stored_df, "buy_exchange", "exchange_rate")) == {
        ("binance", 1400),
        ("bithumb", 1400),
    }


def test_analyze_command_reads_capture_output(run, output, capsys):
    run("capture --start 2026-02-01T23:59:00 --seconds 120")
    run("analyze --input {output}/captures/* --per-folder --tolerance 5")
    assert (
        list_data_files(Path(output, "analyses", "000001", "spreads"))
        and "\t1377.25\t5\t" in capsys.readouterr().out
    )


def test_stream_over_out_of_order_files_runs_to_completion(
    spark, run, awkward_data, output
):
    run("live-spreads --until end --batch-bytes 1 --trigger 0")
    result = spark.read.parquet(f"{output}/live_opportunities").drop("batch_id")
    assert_same_rows(result, run_sql("stream_spreads", awkward_data))


def test_downstream_stages_read_live_pipeline_output(
    spark, run, awkward_data, output, capsys
):
    def read_output(name):
        return spark.read.parquet(f"{output}/{name}")

    run("live --until end")
    published_ticks = run_sql("stream_ingest", awkward_data)
    run("relay --topics {output} --destination {output}/downstream --until end")
    assert collect_sorted_rows(
        read_output("downstream"), "record_id"
    ) == collect_sorted_rows(published_ticks, "seq")

    run("capture --topics {output} --seconds 99999999")
    run("analyze --input {output}/captures/* --per-folder")
    assert collect_sorted_rows(
        read_output("analyses/000001/reports/summary"), "total_ticks"
    ) == [(published_ticks.num_rows,)]
    reports = [read_output(f"analyses/000001/reports/{name}") for name in REPORTS]
    assert capsys.readouterr().out.count("\n") == sum(
        3 + report.count() for report in reports
    )

    run("live-daily --opportunities {output} --until caught-up")
    total_opportunities = sum(
        count
        for (count,) in collect_sorted_rows(
            read_output("local_daily_stats"), "opportunity_count"
        )
    )
    assert (
        total_opportunities
        == run_sql("stream_feeds_to_gold", awkward_data).num_rows
        > 0
    )
