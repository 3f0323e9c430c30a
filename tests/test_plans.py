"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from embergrid import session
from embergrid.operators import enrichment, maintenance, risk, risk_map
from embergrid.operators.readings import (
    parse_readings,
    prepare_risk_readings,
    prepare_on_time_readings,
)
from embergrid.sources.exports import select_day
from embergrid.sources.tables import load


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_do_not_duplicate_parsing(spark, tiny_dir):
    records = spark.read.parquet(f"{tiny_dir}/stream_records.parquet")
    plan = get_executed_plan(prepare_on_time_readings(records).filter("ffwi > 50"))
    assert (
        plan.count("from_json")
        == get_executed_plan(parse_readings(records)).count("from_json")
        > 0
    )
    assert plan.count("(?!0000)") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_enrichment_of_typical_batches_avoids_shuffles_and_python_udfs(spark, tiny_dir):
    responses = enrichment.enrich_batches(
        spark.read.parquet(f"{tiny_dir}/delivery_batches.parquet")
    )
    assert responses.collect()
    final_plan = get_executed_plan(responses).partition("== Initial Plan ==")[0]
    assert (
        "FileScan" in final_plan
        and "Exchange" not in final_plan
        and "Python" not in final_plan
    )


def test_daily_risk_uses_filter_pushdown_partial_aggregation_and_one_shuffle(
    spark, tiny_dir
):
    plan = get_executed_plan(
        risk.daily_risk(prepare_risk_readings(load(spark, tiny_dir, "readings")))
    )
    assert plan.count("Exchange") == 1 and "partial_avg" in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_ranking_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(
        risk.top_regions(prepare_risk_readings(load(spark, tiny_dir, "readings")))
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_single_day_query_uses_partition_pruning(spark, tiny_dir, tmp_path):
    table = maintenance.backfill_summary(
        load(spark, tiny_dir, "readings"), str(tmp_path)
    )
    plan = get_executed_plan(select_day(table.read(), "2025", "01", "02"))
    assert "DataFilters: []" in plan and "PartitionFilters: [isnotnull(" in plan


@pytest.mark.parametrize(
    "query",
    [
        risk_map.cell_risk,
        lambda readings: risk.hourly_profile(prepare_risk_readings(readings)),
    ],
)
def test_generated_code_is_small_enough_for_the_jit_compiler(spark, tiny_dir, query):
    with session.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        execution = query(load(spark, tiny_dir, "readings"))._jdf.queryExecution()
        codegen_output = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert (
        0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000
    )
