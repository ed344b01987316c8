"""One small summary per day, from which any period can be answered.

A summary holds sketches: which station hours of the day had tap and which had
card riders, and how the hourly totals are spread.  Sketches of several days
combine into those of the period, so no reading is needed again.  Runs renew only
the days whose readings have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import time
from farebox.plans import analytics
from farebox.plans.batch_log import BatchLog
from farebox.session import work_dir

#: Sets of up to 2^14 slots are counted exactly, larger ones within about 2 %.
SET_SIZE = 14
#: Ranks are right within about 0.7 %.
QUANTILE_SIZE = 400
SUMMARY = "service_date date, fingerprint bigint, tap binary, card binary, totals binary"


def _latest(log: BatchLog) -> DataFrame:
    """The newest summary of each day."""
    stored = log.read("summaries", SUMMARY)
    newest = stored.groupBy("service_date").agg(F.max("batch").alias("batch"))
    return stored.join(newest, ["service_date", "batch"])


def update_summaries(spark: SparkSession, pivot: DataFrame, state_dir: str) -> int:
    """Summarize the days of ``pivot`` (station hours with ``tap``, ``card`` and
    ``total``) that have no summary yet or another one.  Returns their number."""
    log = BatchLog(spark, state_dir)
    dated = pivot.withColumn("service_date", time.service_date("timestamp"))
    row = F.xxhash64("timestamp", "station_complex_id", "tap", "card", "total")
    days = dated.groupBy("service_date").agg(F.bit_xor(row).alias("fingerprint"))
    changed = days.join(_latest(log).select("service_date", "fingerprint"), ["service_date", "fingerprint"], "left_anti")
    changed = changed.select("service_date", "fingerprint").checkpoint(eager=True)  # one row per day
    count = changed.count()
    if count:
        slot = F.concat_ws(" ", F.hour("timestamp"), "station_complex_id")
        with_slots = dated.join(changed, "service_date").withColumns({f"_{c}": F.when(F.col(c) > 0, slot) for c in ("tap", "card")})
        summaries = with_slots.groupBy("service_date", "fingerprint").agg(
            *[F.expr(f"theta_sketch_agg(_{c}, {SET_SIZE})").alias(c) for c in ("tap", "card")],
            F.expr(f"kll_sketch_agg_bigint(total, {QUANTILE_SIZE})").alias("totals"),
        )
        log.commit({"summaries": (summaries, [])})
    return count


def answer_periods(spark: SparkSession, state_dir: str, period: Column) -> DataFrame:
    """Per value of ``period`` (an expression over ``service_date``), from the
    summaries alone: the days seen, the station hours of the day with tap, card
    and both kinds of riders, and the median and 90th percentile of the hourly totals."""
    merged = _latest(BatchLog(spark, state_dir)).groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.expr(f"theta_union_agg({c}, {SET_SIZE})").alias(c) for c in ("tap", "card")],
        F.expr("kll_merge_agg_bigint(totals)").alias("totals"),
    )
    estimates = {"tap_slots": "tap", "card_slots": "card", "both_slots": "theta_intersection(tap, card)"}
    return merged.select(
        "period",
        "days",
        *[F.expr(f"theta_sketch_estimate({sketch})").alias(name) for name, sketch in estimates.items()],
        *[F.expr(f"kll_sketch_get_quantile_bigint(totals, {q})").alias(name) for name, q in (("p50", "0.5D"), ("p90", "0.9D"))],
    )


def stored_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment use and typical hourly ridership per quarter, from summaries that
    are stored by day."""
    state = work_dir(spark, "daily-summaries")
    update_summaries(spark, analytics.station_hourly_payment_pivot(spark, data_dir), state)
    quarters = answer_periods(spark, state, F.trunc("service_date", "quarter"))
    return quarters.withColumnRenamed("period", "quarter_start")
