"""Worked examples for both stages and the written jobs.

All input lines below are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.operators import aggregates, ordering
from farebox.plans import aggregation, cleaning
from farebox.sources import sinks

HEADER = "transit_timestamp,transit_mode,station_complex_id,station_complex,borough,payment_method,fare_class_category,ridership,transfers,latitude,longitude,Georeference"
RAW = [
    HEADER,
    '01/05/2024 03:00:00 PM,subway,1,"Stop 1 (A,C)",North,tap,Full,5,0,40.7,-73.9,P',
    '01/05/2024 03:45:00 PM,subway,1,"Stop 1 (A,C)",North,tap,Full,5,2,40.7,-73.9,P',
    '01/05/2024 03:00:00 PM,subway,1,"Stop 1 (A,C)",North,tap,Full,12,0,40.7,-73.9,P',
    '01/05/2024 03:00:00 PM,subway,1,"Stop 1 (A,C)",North,tap,Senior,5,0,40.7,-73.9,P',
    '01/05/2024 03:00:00 PM,subway,1,"Stop 1 (A,C)",North,card,Full,3,0,40.7,-73.9,P',
    "01/05/2024 03:00:00 PM,subway,10,Stop 10,South,tap,Full,8,0,40.6,-73.8,P",
    '01/05/2024 04:00:00 PM,subway,1,"Stop 1 (A,C)",North,tap,Full,2,0,40.7,-73.9,P',
    '01/05/2023 03:00:00 PM,subway,1,"Stop 1 (A,C)",North,tap,Full,9,0,40.7,-73.9,P',
    "01/05/2024 03:00:00 PM,subway,2,Stop 2,South,tap,Full,0,0,40.6,-73.8,P",
]
CLEANED_ORDERED = [
    "2024-01-05 15:00:00,1,card,Full,3",
    "2024-01-05 15:00:00,1,tap,Full,12",
    "2024-01-05 15:00:00,1,tap,Full,5",
    "2024-01-05 15:00:00,1,tap,Senior,5",
    "2024-01-05 15:00:00,10,tap,Full,8",
    "2024-01-05 16:00:00,1,tap,Full,2",
]
TOTALS_ORDERED = [
    "2024-01-05 15:00:00,10,tap,8",
    "2024-01-05 15:00:00,1,card,3",
    "2024-01-05 15:00:00,1,tap,22",
    "2024-01-05 16:00:00,1,tap,2",
]
REPORT = {
    "TOTAL_RECORDS": 9,
    "VALID_RECORDS": 7,
    "FILTERED_WRONG_YEAR": 1,
    "INVALID_TIMESTAMP": 0,
    "INVALID_STATION_ID": 0,
    "INVALID_RIDERSHIP": 1,
    "NULL_PAYMENT_METHOD": 0,
    "NULL_FARE_CLASS_CATEGORY": 0,
}

STORED = [
    "timestamp,station_complex_id,payment_method,fare_class_category,ridership",
    "2024-01-05 15:00:00,7,tap,Full,5",
    "2024-01-05 15:00:00,7,tap,Full,5",
    "2024-01-05 15:00:00,7,tap,Senior,-2",
    "2024-01-05 15:00:00,7,tap,Zone,9,5",
    "2024-01-05 15:00:00,7,tap,Full, 5",
    "2024-01-05 15:00:00,7,tap,Full",
    "2024-01-05 15:00:00,7,,Full,4",
    "2024-01-05 15:00:00,,tap,Full,4",
    "whenever,8,card,Full,0",
]


def lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def test_golden_clean_and_totals(spark):
    result = cleaning.clean(lines_df(spark, RAW))
    cleaned_lines = sorted(r.line for r in sinks.format_cleaned(result.cleaned).collect())
    assert cleaned_lines == sorted(CLEANED_ORDERED)
    assert {r.counter: r.records for r in result.report.collect()} == REPORT
    totals = aggregation.station_hourly(result.cleaned)
    assert sorted(r.line for r in sinks.format_station_hourly(totals).collect()) == sorted(TOTALS_ORDERED)


def test_golden_orders(spark):
    cleaned = cleaning.clean(lines_df(spark, RAW)).cleaned
    lines = sinks.format_cleaned(cleaned)
    ordered = ordering.with_global_position(lines, ordering.byte_order("line"), partitions=3).orderBy("position")
    assert [r.line for r in ordered.collect()] == CLEANED_ORDERED
    assert [r.position for r in ordered.collect()] == list(range(1, 7))
    totals = aggregation.station_hourly(cleaned)
    key = F.concat_ws("|", F.col("timestamp").cast("string"), "station_complex_id", "payment_method")
    tl = totals.select(F.concat_ws(",", F.col("timestamp").cast("string"), "station_complex_id", "payment_method", "total_ridership").alias("line"), key.alias("k"))
    got = ordering.with_global_position(tl, ordering.byte_order("k", "line"), partitions=2).orderBy("position")
    assert [r.line for r in got.collect()] == TOTALS_ORDERED


def test_report_has_eight_zero_rows_on_empty_input(spark):
    report = cleaning.clean(lines_df(spark, [HEADER])).report.collect()
    assert [r.counter for r in report] == list(REPORT)
    assert all(r.records == 0 for r in report)


def test_doubling_input_doubles_counters_and_keeps_tables(spark):
    once = cleaning.clean(lines_df(spark, RAW))
    twice = cleaning.clean(lines_df(spark, RAW + RAW))
    c1 = {r.counter: r.records for r in once.report.collect()}
    c2 = {r.counter: r.records for r in twice.report.collect()}
    assert c2 == {k: 2 * v for k, v in c1.items()}
    assert sorted(once.cleaned.collect()) == sorted(twice.cleaned.collect())


def test_second_stage_alone(spark):
    parsed = aggregation.parse_cleaned_lines(lines_df(spark, STORED), keep=())
    got = {(r.timestamp, r.station_complex_id, r.payment_method): r.total_ridership for r in aggregation.aggregate_lines(parsed).collect()}
    assert got == {("2024-01-05 15:00:00", "7", "tap"): 17, ("2024-01-05 15:00:00", "", "tap"): 4, ("whenever", "8", "card"): 0}
    reasons = {r.line: r.reason for r in parsed.where(F.col("reason").isNotNull()).collect()}
    assert reasons == {
        STORED[0]: "BAD_RIDERSHIP",
        "2024-01-05 15:00:00,7,tap,Full, 5": "BAD_RIDERSHIP",
        "2024-01-05 15:00:00,7,tap,Full": "SHORT_LINE",
        "2024-01-05 15:00:00,7,,Full,4": "EMPTY_PAYMENT",
    }


def test_sum_is_64_bit(spark):
    rows = [("2024-01-05 15:00:00", "7", "tap", "Full", 2147483647), ("2024-01-05 15:00:00", "7", "tap", "Senior", 1)]
    df = spark.createDataFrame(rows, "timestamp string, station_complex_id string, payment_method string, fare_class_category string, ridership int")
    assert aggregates.sum_by_station_hour(df).first().total_ridership == 2147483648


def _write_raw(tmp_path, lines):
    src = tmp_path / "raw"
    src.mkdir()
    (src / "export.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(src)


@pytest.mark.parametrize("handoff", ["parquet", "text"])
def test_two_stage_job_writes_both_tables(spark, tmp_path, handoff):
    src = _write_raw(tmp_path, RAW)
    out = str(tmp_path / "out")
    paths = aggregation.run_two_stage_job(spark, src, out, handoff=handoff)
    assert paths["counters"] == REPORT
    if handoff == "text":
        cleaned = sorted(r.value for r in spark.read.text(paths["cleaned"]).collect())
        totals = sorted(r.value for r in spark.read.text(paths["station_hourly"]).collect())
        assert cleaned == sorted(CLEANED_ORDERED)
        assert totals == sorted(TOTALS_ORDERED)
    else:
        assert spark.read.parquet(paths["cleaned"]).count() == 6
        assert spark.read.parquet(paths["station_hourly"]).agg(F.sum("total_ridership")).first()[0] == 35
    with pytest.raises(sinks.OutputExistsError):
        aggregation.run_two_stage_job(spark, src, out, handoff=handoff)


def test_text_handoff_shifts_comma_values(spark, tmp_path):
    line = '01/05/2024 03:07:09 PM,subway,7,S,North,tap,"Zone,9",5,0,40.7,-73.9,P'
    src = _write_raw(tmp_path, [line])
    typed = aggregation.station_hourly(cleaning.clean(lines_df(spark, [line])).cleaned).first().total_ridership
    assert typed == 5
    out = str(tmp_path / "out")
    paths = aggregation.run_two_stage_job(spark, src, out, handoff="text")
    assert [r.value for r in spark.read.text(paths["station_hourly"]).collect()] == ["2024-01-05 15:00:00,7,tap,9"]


def test_cleaning_job_refuses_existing_output(spark, tmp_path):
    src = _write_raw(tmp_path, RAW)
    out = tmp_path / "cleaned"
    out.mkdir()
    with pytest.raises(sinks.OutputExistsError):
        cleaning.run_cleaning_job(spark, src, str(out), str(tmp_path / "report"))
    assert not os.path.exists(tmp_path / "report")


def test_text_lines_round_trip_through_the_second_stage_reader(spark):
    cleaned = cleaning.clean(lines_df(spark, RAW)).cleaned
    lines = sinks.format_cleaned(cleaned)
    parsed = aggregation.parse_cleaned_lines(lines, keep=())
    back = parsed.select(F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "station_complex_id", "payment_method", "ridership")
    assert sorted(back.collect()) == sorted(cleaned.select("timestamp", "station_complex_id", "payment_method", "ridership").collect())
    assert parsed.where(F.col("reason").isNotNull()).count() == 0


def test_cleaning_job_writes_the_quarantine_beside_the_cleaned_table(spark, tmp_path):
    src = _write_raw(tmp_path, RAW)
    counters = dict(
        cleaning.run_cleaning_job(spark, src, str(tmp_path / "cleaned"), str(tmp_path / "report"), quarantine_path=str(tmp_path / "quarantine"))
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    per_reason = {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert per_reason == {k: v for k, v in counters.items() if k not in ("TOTAL_RECORDS", "VALID_RECORDS") and v}
    assert sorted(r.line for r in quarantine.collect()) == sorted([RAW[8], RAW[9]])


def test_a_failing_first_stage_writes_no_totals(spark, tmp_path):
    out = tmp_path / "out"
    with pytest.raises(Exception):
        aggregation.run_two_stage_job(spark, str(tmp_path / "no-such-input"), str(out))
    assert not (out / "station_hourly").exists()


def test_single_stage_writers_refuse_existing_paths(spark, tmp_path):
    cleaned = cleaning.clean(lines_df(spark, RAW)).cleaned
    target = str(tmp_path / "lines")
    sinks.write_cleaned(cleaned, target)
    with pytest.raises(Exception):
        sinks.write_cleaned(cleaned, target)
    parts = tmp_path / "parts"
    sinks.write_cleaned(cleaned, str(parts))
    aggregation.run_aggregation_job(spark, f"{parts}/part-*", str(tmp_path / "totals"))
    with pytest.raises(sinks.OutputExistsError):
        aggregation.run_aggregation_job(spark, f"{parts}/part-*", str(tmp_path / "totals"))


def test_all_years_table_is_laid_out_by_year(spark, tmp_path):
    lines = RAW + ['01/05/2022 03:00:00 PM,subway,1,"Stop 1 (A,C)",North,tap,Full,4,0,40.7,-73.9,P']
    all_years = cleaning.clean(lines_df(spark, lines), year=None).cleaned.withColumn("year", F.year("timestamp"))
    path = tmp_path / "by_year"
    cleaning.write_cleaned_by_year(all_years, str(path))
    assert sorted(p.name for p in path.iterdir() if p.name.startswith("year=")) == ["year=2022", "year=2023", "year=2024"]
    back = spark.read.parquet(str(path)).where(F.col("year") == 2024)
    assert back.count() == 6


def test_command_line_writes_every_year(spark, tmp_path):
    from farebox.__main__ import main

    line = '01/05/2022 03:00:00 PM,subway,1,"Stop 1 (A,C)",North,tap,Full,4,0,40.7,-73.9,P'
    out = str(tmp_path / "by_year")
    assert main(["all-years", _write_raw(tmp_path, [*RAW, line]), out]) == 0
    years = {r["year"]: r["count"] for r in spark.read.parquet(out).groupBy("year").count().collect()}
    assert years[2022] == 1 and years[2024] == 6


def test_command_line_runs_both_stages(spark, tmp_path, capsys):
    from farebox.__main__ import main

    src = _write_raw(tmp_path, RAW)
    assert main(["run", src, str(tmp_path / "cli"), "--handoff", "text", "--quarantine"]) == 0
    printed = capsys.readouterr().out
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "cli" / "rejected")).collect()) == sorted([RAW[8], RAW[9]])
    assert "TOTAL_RECORDS: 9" in printed and "VALID_RECORDS: 7" in printed
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "cli" / "station_hourly")).collect()) == sorted(TOTALS_ORDERED)


def test_ordered_part_files_are_sorted_by_their_bytes(spark, tmp_path):
    result = cleaning.clean(lines_df(spark, RAW))
    sinks.write_cleaned(result.cleaned.coalesce(1), str(tmp_path / "cleaned"), ordered=True)
    sinks.write_station_hourly(aggregation.station_hourly(result.cleaned).coalesce(1), str(tmp_path / "totals"), ordered=True)
    for name, want in (("cleaned", CLEANED_ORDERED), ("totals", TOTALS_ORDERED)):
        (part,) = (tmp_path / name).glob("part-*")
        assert part.read_text().splitlines() == want


def test_positions_follow_the_joined_columns(spark):
    rows = [("b", 1), ("a", 10), ("a", 9), ("\u00e9", 0), ("Z", 5), ("a", 9)]
    got = ordering.order_output(spark.createDataFrame(rows, "name string, n int"), ["name", "n"], "|", partitions=3).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(i, *r) for i, r in enumerate([("Z", 5), ("a", 10), ("a", 9), ("a", 9), ("b", 1), ("\u00e9", 0)], 1)]
