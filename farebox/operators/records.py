"""Per-line operators of the cleaning stage: header removal, field splitting,
normalization, parsing and the ordered validation rules.

Each operator maps a DataFrame to a DataFrame with built-in expressions only.
:func:`classify_lines` composes them into one narrow, shuffle-free stage that
gives every raw line exactly one outcome.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import text, time
from farebox.operators import rules

HEADER_PREFIX = "transit_timestamp"

# Outcome names of the data quality report, in report order.  TOTAL_RECORDS
# counts every non-header line; each line adds to exactly one other counter.
TOTAL_RECORDS = "TOTAL_RECORDS"
VALID_RECORDS = "VALID_RECORDS"
FILTERED_WRONG_YEAR = "FILTERED_WRONG_YEAR"
INVALID_TIMESTAMP = "INVALID_TIMESTAMP"
INVALID_STATION_ID = "INVALID_STATION_ID"
INVALID_RIDERSHIP = "INVALID_RIDERSHIP"
NULL_PAYMENT_METHOD = "NULL_PAYMENT_METHOD"
NULL_FARE_CLASS_CATEGORY = "NULL_FARE_CLASS_CATEGORY"

OUTCOMES = (
    VALID_RECORDS,
    FILTERED_WRONG_YEAR,
    INVALID_TIMESTAMP,
    INVALID_STATION_ID,
    INVALID_RIDERSHIP,
    NULL_PAYMENT_METHOD,
    NULL_FARE_CLASS_CATEGORY,
)
COUNTERS = (TOTAL_RECORDS,) + OUTCOMES

CLEANED_COLUMNS = ("timestamp", "station_complex_id", "payment_method", "fare_class_category", "ridership")


@dataclass(frozen=True)
class RawLayout:
    """Positions of the fields the cleaning rules read in a raw export line."""

    min_fields: int = 12
    time: int = 0
    station: int = 2
    payment: int = 5
    fare_class: int = 6
    ridership: int = 7


DEFAULT_LAYOUT = RawLayout()


def barrier(df: DataFrame) -> DataFrame:
    """Materialize the current columns once per row.

    Catalyst pushes filters below projections by inlining the projected
    expressions, which would re-evaluate the split and the regular
    expressions inside every rule.  A one-row generator stops that: filters
    on its output cannot move below it, and every expression above it reads
    plain columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def drop_headers(df: DataFrame, col: str = "line", prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop every line that starts with the header prefix, wherever it occurs.

    The test is exact and case-sensitive: a header behind a byte-order mark,
    a space or a quote is kept and later counted as a bad line."""
    return df.where(~F.col(col).startswith(prefix))


def normalize_fields(df: DataFrame, col: str = "fields") -> DataFrame:
    """Normalize every field of the array column ``col`` in place."""
    return df.withColumn(col, F.transform(col, text.normalize_field))


def _required(fields: Column, n_fields: Column, pos: int, layout: RawLayout) -> Column:
    return F.when(n_fields >= layout.min_fields, text.normalize_field(F.get(fields, pos)))


def classify_lines(
    df: DataFrame,
    year: int | None = 2024,
    col: str = "line",
    keep: Sequence[str] = (),
    layout: RawLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Give each non-header line its outcome and parsed values.

    Header lines are classified like any other line, so drop them first
    (:func:`drop_headers`) or ignore their outcome.
    Output columns: ``keep``, then ``n_fields``, the normalized texts
    ``time_text``, ``station_complex_id``, ``payment_method``,
    ``fare_class_category`` and ``ridership_text`` (NULL for lines with too
    few fields), the parsed ``parsed`` time and its hour ``timestamp``, the
    parsed ``ridership``, the captured ``time_parts`` (month, day, year,
    hour, minute, second, marker), the flags ``station_missing``,
    ``payment_missing``, ``fare_class_missing`` and ``ridership_missing``,
    and ``outcome``: the first rule of :mod:`farebox.operators.rules` the
    line fails (fewer fields or unparsable time, year, station, ridership,
    payment method, fare class), otherwise ``VALID_RECORDS``.  With
    ``year=None`` the year rule is skipped.
    """
    return classify_texts(required_texts(df, col, keep, layout), year=year, keep=keep, layout=layout)


def required_texts(df: DataFrame, col: str = "line", keep: Sequence[str] = (), layout: RawLayout = DEFAULT_LAYOUT, also: Mapping[str, int] | None = None) -> DataFrame:
    """Split each line and keep ``n_fields`` and the normalized texts that the
    rules read (NULL for lines with too few fields).  ``also`` names further
    fields by position."""
    split = df.select(*keep, text.split_fields(col).alias("_fields"))
    f, n = F.col("_fields"), F.size("_fields")
    wanted = {
        "time_text": layout.time,
        "station_complex_id": layout.station,
        "payment_method": layout.payment,
        "fare_class_category": layout.fare_class,
        "ridership_text": layout.ridership,
        **(also or {}),
    }
    texts = [_required(f, n, position, layout).alias(name) for name, position in wanted.items()]
    return barrier(split.select(*keep, n.alias("n_fields"), *texts))


def classify_texts(normalized: DataFrame, year: int | None = 2024, keep: Sequence[str] = (), layout: RawLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The second half of :func:`classify_lines`: parse the texts of
    :func:`required_texts` and give each line its outcome."""
    parsed = barrier(
        normalized.select(
            "*",
            time.transit_time_parts("time_text").alias("_parts"),
            text.parse_int32("ridership_text").alias("ridership"),
            text.is_missing("station_complex_id").alias("station_missing"),
            text.is_missing("ridership_text").alias("ridership_missing"),
            text.is_missing("payment_method").alias("payment_missing"),
            text.is_missing("fare_class_category").alias("fare_class_missing"),
        )
        .withColumn("parsed", time.lenient_timestamp("_parts"))
        .withColumn("timestamp", time.lenient_timestamp("_parts", floor_to_hour=True))
    )
    outcome = rules.first_failure(rules.ordered_rules(year, layout.min_fields), VALID_RECORDS)
    return parsed.select(
        *keep,
        "n_fields",
        "time_text",
        "station_complex_id",
        "payment_method",
        "fare_class_category",
        "ridership_text",
        "parsed",
        "timestamp",
        "ridership",
        F.col("_parts").alias("time_parts"),
        "station_missing",
        "payment_missing",
        "fare_class_missing",
        "ridership_missing",
        outcome.alias("outcome"),
    )


def project_cleaned(classified: DataFrame) -> DataFrame:
    """Keep the valid lines, reduced to the five cleaned columns."""
    return classified.where(F.col("outcome") == VALID_RECORDS).select(*CLEANED_COLUMNS)


def deduplicate(cleaned: DataFrame) -> DataFrame:
    """One row per distinct cleaned reading.

    Two lines that differ only in minutes, transfers or unused columns map to
    the same reading and collapse here.  Spark de-duplicates inside each map
    task before the shuffle, so heavily repeated readings cost one row per
    task on the wire."""
    return cleaned.distinct()


def parse_timestamps(df: DataFrame, col: str, out: str = "parsed") -> DataFrame:
    """Add the lenient parse of the transit time text in ``col`` (NULL when
    it does not parse)."""
    parts = f"_{out}_parts"
    with_parts = df.withColumn(parts, time.transit_time_parts(col))
    return with_parts.withColumn(out, time.lenient_timestamp(parts)).drop(parts)


def truncate_to_hour(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Drop minutes and seconds of the ``timestamp_ntz`` column ``col``."""
    return df.withColumn(out or col, time.floor_hour(col))


def flag_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_missing`` for each column: NULL, blank, null or none."""
    return df.select("*", *[text.is_missing(c).alias(f"{c}_missing") for c in cols])


def parse_integers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each text column by its strict 32-bit integer value (or NULL)."""
    return df.select(*[text.parse_int32(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def format_lines(df: DataFrame, cols: Sequence[str], out: str = "line") -> DataFrame:
    """Comma-join the columns as text with no quoting or escaping."""
    return df.select(text.join_fields(*cols).alias(out))
