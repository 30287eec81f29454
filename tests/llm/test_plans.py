"""Check the physical plan properties that affect scalability: column pruning, UDF evaluations and shuffles."""

import re

import pytest

from spreadscan.llm import queries
from spreadscan.llm.quality import drop_low_quality
from spreadscan.llm.tables import read_corpus_table


def parse_physical_plan(rows, capsys):
    rows.explain("formatted")
    plan = capsys.readouterr().out
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE), re.findall(
        "ReadSchema: (.*)", plan
    )


@pytest.mark.parametrize(
    "query", [queries.token_counts, queries.bpe_round_trip, queries.predicted_languages]
)
def test_query_scans_once_with_column_pruning_and_no_shuffle(
    spark, data_root, capsys, query
):
    operators, read_schemas = parse_physical_plan(
        query(spark, str(data_root / "sf0.001")), capsys
    )
    assert read_schemas == ["struct<doc_id:bigint,text:string>"]
    assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators


def test_quality_filter_evaluates_udf_once_without_shuffle(spark, data_root, capsys):
    operators, _ = parse_physical_plan(
        drop_low_quality(
            read_corpus_table(spark, str(data_root / "sf0.001"), "documents")
        ),
        capsys,
    )
    assert (
        operators.count("ArrowEvalPython") == operators.count("Scan") == 1
        and "Exchange" not in operators
    )
