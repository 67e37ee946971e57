"""Physical plans of the model as they would run on large inputs (automatic
broadcast off): pruned scans, pushed filters, one exchange per input, only
the county dimension broadcast, no Python and no cartesian product."""

import os
import re

import pytest

from tractwise import jobs
from tractwise.plans import checks, marts, reports


@pytest.fixture()
def big_plan_spark(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.enabled")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan(big_plan_spark, data_dir):
    fact = jobs._fact(big_plan_spark, os.path.join(data_dir, "sf0.01"))
    plan = plan_of(fact)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 5
    assert all("census_block_group" in e and "acs_year" in e for e in exchanges)
    broadcasts = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan)
    assert len(broadcasts) == 1 and "substring" in broadcasts[0]


def test_scans_are_pruned_and_filtered(big_plan_spark, data_dir):
    plan = plan_of(jobs._fact(big_plan_spark, os.path.join(data_dir, "sf0.01")))
    housing = [l for l in plan.split("\n") if "cbg_b25_" in l and "FileScan" in l]
    assert housing
    for line in housing:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        assert sorted(c.split(":")[0] for c in schema.split(",")) == sorted(
            ["CENSUS_BLOCK_GROUP", "B25070e1", "B25070e9", "B25070e10"]
        )
    labor = [l for l in plan.split("\n") if "cbg_b23_" in l and "FileScan" in l]
    assert all("GreaterThan(B23025e1,0)" in l for l in labor)


def test_summary_aggregates_before_its_only_extra_shuffle(big_plan_spark, data_dir):
    summary = marts.national_summary(jobs._fact(big_plan_spark, os.path.join(data_dir, "sf0.01")))
    plan = plan_of(summary)
    assert "partial_count" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 6


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: reports.risk_transitions(jobs._fact(s, d)),
        lambda s, d: reports.coverage_summary(jobs._fact(s, d)),
        lambda s, d: checks.geography_match_audit(jobs.raw_tables(s, d)),
        lambda s, d: checks.duplicate_key_audit(jobs.raw_tables(s, d), ["cbg_b19_2019"]),
    ],
)
def test_reports_have_no_python_or_cartesian(big_plan_spark, data_dir, build):
    plan = plan_of(build(big_plan_spark, os.path.join(data_dir, "sf0.01")))
    assert "CartesianProduct" not in plan and "EvalPython" not in plan and "BroadcastNestedLoopJoin" not in plan
