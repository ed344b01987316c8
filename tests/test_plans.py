"""Plan shape: one field split per line, no Python in the plan, pruned
scans, and no more shuffles than the aggregates need."""

import re

from farebox.functions.text import FIELD_SEPARATOR
from farebox.plans import aggregation, cleaning


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_field_split_is_evaluated_once_per_line(spark, sf001):
    plan = optimized(cleaning.clean_ridership(spark, sf001))
    assert plan.count(FIELD_SEPARATOR) == 1
    assert plan.count("array_join(reverse(") == 1
    report = optimized(cleaning.ridership_quality_report(spark, sf001))
    assert report.count(FIELD_SEPARATOR) == 1


def test_no_python_evaluation_in_core_plans(spark, sf001):
    for fn in (cleaning.clean_ridership, cleaning.ridership_quality_report, aggregation.station_hourly_totals, aggregation.aggregate_cleaned_lines):
        plan = physical(fn(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_the_line_column(spark, sf001):
    df = aggregation.station_hourly_totals(spark, sf001)
    plan = physical(df)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<line:string>" for s in schemas)
    assert "StringStartsWith(line,transit_timestamp)" in plan


def test_station_hourly_needs_two_hash_exchanges(spark, sf001):
    plan = physical(aggregation.station_hourly_totals(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_partial_aggregation_before_each_shuffle(spark, sf001):
    df = aggregation.station_hourly_totals(spark, sf001)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_sum" in text
    assert text.count("HashAggregate") >= 4


def test_per_line_views_shuffle_ids_not_raw_lines(spark, sf001):
    df = cleaning.classify_records(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "hashpartitioning(line_id" in text
    # The only operators that still see the raw line are the scan, the
    # header filter, the spread and the parse below the barrier.
    agg_keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", text)
    assert agg_keys and all("line#" not in keys for keys in agg_keys)
    assert "SortAggregate" not in text
