"""The validation rules of the cleaning stage, each defined once.

A rule is an outcome name and a predicate over the parsed columns that
:func:`farebox.operators.records.classify_lines` produces (``n_fields``,
``parsed``, ``station_missing``, ``ridership``, ``ridership_missing``,
``payment_missing``, ``fare_class_missing``).  The classifier turns the
ordered list into one ``CASE WHEN``, so every line gets the first rule it
fails; the filter operators below keep the lines that pass one rule.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_FIELDS = 12


@dataclass(frozen=True)
class Rule:
    outcome: str
    fails: Callable[[], Column]


def too_few_fields(minimum: int = MIN_FIELDS) -> Column:
    return F.col("n_fields") < minimum


def unparsable_time() -> Column:
    return F.col("parsed").isNull()


def wrong_year(year: int) -> Column:
    return F.year("parsed") != F.lit(year)


def missing_station() -> Column:
    return F.col("station_missing")


def bad_ridership() -> Column:
    r = F.col("ridership")
    return F.col("ridership_missing") | r.isNull() | (r <= 0)


def missing_payment() -> Column:
    return F.col("payment_missing")


def missing_fare_class() -> Column:
    return F.col("fare_class_missing")


def ordered_rules(year: int | None = 2024, minimum: int = MIN_FIELDS) -> list[Rule]:
    """The rules in the order they are tested; no year rule when ``year`` is None."""
    rules = [
        Rule("INVALID_TIMESTAMP", lambda: too_few_fields(minimum)),
        Rule("INVALID_TIMESTAMP", unparsable_time),
    ]
    if year is not None:
        rules.append(Rule("FILTERED_WRONG_YEAR", lambda: wrong_year(year)))
    rules += [
        Rule("INVALID_STATION_ID", missing_station),
        Rule("INVALID_RIDERSHIP", bad_ridership),
        Rule("NULL_PAYMENT_METHOD", missing_payment),
        Rule("NULL_FARE_CLASS_CATEGORY", missing_fare_class),
    ]
    return rules


def first_failure(rules: list[Rule], valid: str = "VALID_RECORDS") -> Column:
    """The outcome of the first failing rule, else ``valid``."""
    expr = None
    for rule in rules:
        expr = F.when(rule.fails(), rule.outcome) if expr is None else expr.when(rule.fails(), rule.outcome)
    return expr.otherwise(valid) if expr is not None else F.lit(valid)


def _keep(df: DataFrame, fails: Column) -> DataFrame:
    return df.where(~F.coalesce(fails, F.lit(False)))


def require_field_count(df: DataFrame, minimum: int = MIN_FIELDS) -> DataFrame:
    """Keep lines with at least ``minimum`` fields; extra fields are allowed."""
    return _keep(df, too_few_fields(minimum))


def filter_year(df: DataFrame, year: int = 2024) -> DataFrame:
    """Keep lines whose parsed time falls in ``year``, after any rollover."""
    return df.where(F.year("parsed") == F.lit(year))


def require_station(df: DataFrame) -> DataFrame:
    return _keep(df, missing_station())


def require_positive_count(df: DataFrame) -> DataFrame:
    """Keep lines whose ridership is a 32-bit integer above zero."""
    return _keep(df, bad_ridership())


def require_payment_method(df: DataFrame) -> DataFrame:
    return _keep(df, missing_payment())


def require_fare_class(df: DataFrame) -> DataFrame:
    return _keep(df, missing_fare_class())
