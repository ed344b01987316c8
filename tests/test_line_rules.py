"""Single-line cases for the cleaning rules.

Each case edits fields of one base export line by position and states the
cleaned line, the rejection counter, or SKIPPED for a header that is not
counted.  The lines are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from farebox.functions.text import join_fields
from farebox.operators import records

BASE = ["01/05/2024 03:07:09 PM", "subway", "7", '"Stop 7 (A,C)"', "North", "tap", "Full", "5", "0", "40.7", "-73.9", "POINT (-73.9 40.7)"]
OK = "2024-01-05 15:00:00,7,tap,Full,5"

# (case id, {position: replacement} or a whole line, expected)
CASES = [
    ("B1", {}, OK),
    ("T1", {0: "01/05/2024 12:00:00 AM"}, "2024-01-05 00:00:00,7,tap,Full,5"),
    ("T2", {0: "01/05/2024 12:59:59 PM"}, "2024-01-05 12:00:00,7,tap,Full,5"),
    ("T3", {0: "1/5/2024 3:07:09 pm"}, OK),
    ("T4", {0: "02/29/2024 01:00:00 AM"}, "2024-02-29 01:00:00,7,tap,Full,5"),
    ("T5", {0: "02/30/2024 01:00:00 AM"}, "2024-03-01 01:00:00,7,tap,Full,5"),
    ("T6", {0: "01/05/2024 13:00:00 PM"}, "2024-01-06 01:00:00,7,tap,Full,5"),
    ("T7", {0: "13/01/2023 01:00:00 AM"}, "2024-01-01 01:00:00,7,tap,Full,5"),
    ("T8", {0: "12/31/2024 11:60:00 PM"}, "FILTERED_WRONG_YEAR"),
    ("T9", {0: "01/05/2024 03:07:09 PM EST"}, OK),
    ("T10", {0: "01/05/24 03:07:09 PM"}, "FILTERED_WRONG_YEAR"),
    ("T11", {0: "12/31/2023 11:59:59 PM"}, "FILTERED_WRONG_YEAR"),
    ("T12", {0: "2024-01-05 15:07:09"}, "INVALID_TIMESTAMP"),
    ("T13", {0: "01/05/2024 15:07:09"}, "INVALID_TIMESTAMP"),
    ("T14", {0: ""}, "INVALID_TIMESTAMP"),
    ("T15", {0: "03/10/2024 02:30:00 AM"}, "2024-03-10 02:00:00,7,tap,Full,5"),
    ("T16", {0: '"01/05/2024 03:07:09 PM"'}, OK),
    ("K1", {2: ""}, "INVALID_STATION_ID"),
    ("K2", {2: "NULL"}, "INVALID_STATION_ID"),
    ("K3", {2: '"  "'}, "INVALID_STATION_ID"),
    ("K4", {2: ' "7" '}, OK),
    ("K5", {2: '" 7 "'}, "2024-01-05 15:00:00, 7 ,tap,Full,5"),
    ("K6", {2: '" null "'}, "2024-01-05 15:00:00, null ,tap,Full,5"),
    ("K7", {2: "007"}, "2024-01-05 15:00:00,007,tap,Full,5"),
    ("K8", {2: "\t7\t"}, OK),
    ("K9", {2: "N/A"}, "2024-01-05 15:00:00,N/A,tap,Full,5"),
    ("R1", {7: "0"}, "INVALID_RIDERSHIP"),
    ("R2", {7: "-3"}, "INVALID_RIDERSHIP"),
    ("R3", {7: ""}, "INVALID_RIDERSHIP"),
    ("R4", {7: "5.0"}, "INVALID_RIDERSHIP"),
    ("R5", {7: '"1,234"'}, "INVALID_RIDERSHIP"),
    ("R6", {7: "2147483648"}, "INVALID_RIDERSHIP"),
    ("R7", {7: "2147483647"}, "2024-01-05 15:00:00,7,tap,Full,2147483647"),
    ("R8", {7: "+005"}, OK),
    ("R9", {7: '" 5"'}, "INVALID_RIDERSHIP"),
    ("R10", {7: ' "5" '}, OK),
    ("P1", {5: "None"}, "NULL_PAYMENT_METHOD"),
    ("P2", {5: "TAP"}, "2024-01-05 15:00:00,7,TAP,Full,5"),
    ("P3", {6: '""'}, "NULL_FARE_CLASS_CATEGORY"),
    ("P4", {6: '"a""b"'}, '2024-01-05 15:00:00,7,tap,a""b,5'),
    ("P5", {6: '"Zone,9"'}, "2024-01-05 15:00:00,7,tap,Zone,9,5"),
    ("X1", {0: "01/05/2023 03:07:09 PM", 2: ""}, "FILTERED_WRONG_YEAR"),
    ("X2", {2: "", 7: "0"}, "INVALID_STATION_ID"),
    ("X3", {7: "0", 5: ""}, "INVALID_RIDERSHIP"),
    ("X4", {5: "", 6: ""}, "NULL_PAYMENT_METHOD"),
    ("L1", {11: ""}, OK),
    ("L2", {11: "a,b"}, OK),
    ("L3", {3: 'Stop "7'}, "INVALID_TIMESTAMP"),
    ("L4", {0: "transit_timestamp"}, "SKIPPED"),
    ("L5", {0: '"transit_timestamp"'}, "INVALID_TIMESTAMP"),
    ("L6", "", "INVALID_TIMESTAMP"),
    ("L7", "01/05/2023 03:07:09 PM,subway,7,S,North,tap,Full,5,0,40.7,-73.9", "INVALID_TIMESTAMP"),
    # Extra odd rows: full-width digits, a no-break space, a stray tab field.
    ("O1", {7: "５"}, "INVALID_RIDERSHIP"),
    ("O2", {5: "\u00a0"}, "2024-01-05 15:00:00,7,\u00a0,Full,5"),
    ("O3", {2: "\t"}, "INVALID_STATION_ID"),
    ("O4", {0: "00/05/2024 03:07:09 PM"}, "FILTERED_WRONG_YEAR"),
    ("O5", {0: "01/05/2024 03:07:09 PM", 12: "extra"}, OK),
]


def build_line(change) -> str:
    if isinstance(change, str):
        return change
    fields = list(BASE)
    for pos, value in change.items():
        while pos >= len(fields):
            fields.append("")
        fields[pos] = value
    return ",".join(fields)


def outcomes(spark, year=2024):
    rows = [(cid, build_line(ch)) for cid, ch, _ in CASES]
    df = spark.createDataFrame(rows, "case_id string, line string")
    kept = records.drop_headers(df)
    classified = records.classify_lines(kept, year=year, keep=["case_id"])
    result = F.when(F.col("outcome") == "VALID_RECORDS", join_fields(*records.CLEANED_COLUMNS)).otherwise(F.col("outcome"))
    got = {r.case_id: r.result for r in classified.select("case_id", result.alias("result")).collect()}
    return got


def test_every_case(spark):
    got = outcomes(spark)
    wrong = {}
    for cid, _, want in CASES:
        have = got.get(cid, "SKIPPED")
        if have != want:
            wrong[cid] = (have, want)
    assert not wrong


def test_cases_agree_under_daylight_saving_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = outcomes(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got["T15"] == "2024-03-10 02:00:00,7,tap,Full,5"
    assert all(got.get(cid, "SKIPPED") == want for cid, _, want in CASES)


@pytest.mark.parametrize(
    "line",
    ["", ",", "a,b", '"a,b",c', 'a,"b', '"', '""', 'a,"b,c,d', '"x,",y,"', ",,", '"a""b",c', 'x"y,z"w,v', '"a,b"c",d', 'a,b"', ",a"],
)
def test_linear_split_equals_lookahead_rule(spark, line):
    from farebox.functions import text

    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(text.split_fields("line").alias("a"), text.split_fields_lookahead("line").alias("b")).first()
    assert row.a == row.b
    assert ",".join(row.a) == line


def test_split_matches_brute_force_rule(spark):
    """Every string of up to five characters over comma, quote and a letter:
    split where an even number of quotes follows."""
    import itertools

    from farebox.functions import text

    def brute(s):
        out, cur = [], ""
        for i, ch in enumerate(s):
            if ch == "," and s[i + 1 :].count('"') % 2 == 0:
                out.append(cur)
                cur = ""
            else:
                cur += ch
        return out + [cur]

    strings = ["".join(p) for n in range(6) for p in itertools.product(',"a', repeat=n)]
    df = spark.createDataFrame([(s,) for s in strings], "line string")
    got = {r.line: r.f for r in df.select("line", text.split_fields("line").alias("f")).collect()}
    assert all(got[s] == brute(s) for s in strings)


def test_rule_filters_in_order_keep_exactly_the_valid_lines(spark):
    from farebox.operators import rules

    rows = [(cid, build_line(ch)) for cid, ch, _ in CASES]
    df = spark.createDataFrame(rows, "case_id string, line string")
    classified = records.classify_lines(records.drop_headers(df), keep=["case_id"])
    kept = classified
    for step in (
        rules.require_field_count,
        lambda d: d.where(d.parsed.isNotNull()),
        rules.filter_year,
        rules.require_station,
        rules.require_positive_count,
        rules.require_payment_method,
        rules.require_fare_class,
    ):
        kept = step(kept)
    valid = {r.case_id for r in classified.where(F.col("outcome") == "VALID_RECORDS").collect()}
    assert {r.case_id for r in kept.collect()} == valid
    assert valid == {cid for cid, _, want in CASES if want[:4] == "2024"}


def test_column_operators(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("1/5/2024 3:07:09 pm", " 5", "+005", "x,y"), ("02/30/2024 01:00:00 AM", "NULL", "2147483648", ""), ("junk", "", "7", "z")],
        "t string, a string, r string, f string",
    )
    out = records.parse_timestamps(df, "t")
    out = records.truncate_to_hour(out, "parsed", out="hour")
    out = records.flag_missing(out, ["a", "f"])
    out = records.parse_integers(out, ["r"])
    rows = out.orderBy("t").collect()
    assert [r.parsed for r in rows] == [dt.datetime(2024, 3, 1, 1, 0), dt.datetime(2024, 1, 5, 15, 7, 9), None]
    assert [r.hour for r in rows] == [dt.datetime(2024, 3, 1, 1, 0), dt.datetime(2024, 1, 5, 15, 0), None]
    assert [(r.a_missing, r.f_missing) for r in rows] == [(True, True), (False, False), (True, False)]
    assert [r.r for r in rows] == [None, 5, 7]
    lines = records.format_lines(out.orderBy("t"), ["hour", "r", "f"]).collect()
    assert [r.line for r in lines] == ["2024-03-01 01:00:00,", "2024-01-05 15:00:00,5,x,y", "7,z"]
