"""Reading raw export text: every line is a row, blank ones included, and
quoted newlines are not special.  The file content is made up for the test."""

from farebox.plans import cleaning
from farebox.sources import landing


def test_blank_lines_are_rows_and_count_as_bad_lines(spark, tmp_path):
    header = "transit_timestamp,transit_mode,station_complex_id,station_complex,borough,payment_method,fare_class_category,ridership,transfers,latitude,longitude,Georeference"
    good = '01/05/2024 03:07:09 PM,subway,7,"Stop 7 (A,C)",North,tap,Full,5,0,40.7,-73.9,P'
    (tmp_path / "a.csv").write_text("\n".join([header, good, "", good, ""]) + "\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("\n".join([header, good]) + "\n", encoding="utf-8")
    lines = landing.read_lines(spark, str(tmp_path), with_file=True)
    assert lines.count() == 7
    assert {r.source_file.rsplit("/", 1)[-1] for r in lines.select("source_file").distinct().collect()} == {"a.csv", "b.csv"}
    report = {r.counter: r.records for r in cleaning.clean(lines).report.collect()}
    assert report["TOTAL_RECORDS"] == 5 and report["VALID_RECORDS"] == 3 and report["INVALID_TIMESTAMP"] == 2
    assert cleaning.clean(lines).cleaned.count() == 1
