SELECT DISTINCT line_id, time_text AS transit_timestamp, parsed, outcome
FROM classified
WHERE parsed IS NOT NULL AND n_fields >= 12 AND (
  TRY_CAST(tp.mo AS INTEGER) NOT BETWEEN 1 AND 12
  OR TRY_CAST(tp.d AS INTEGER) < 1
  OR TRY_CAST(tp.d AS INTEGER) > CASE WHEN TRY_CAST(tp.mo AS INTEGER) BETWEEN 1 AND 12
        THEN day(last_day(make_date(TRY_CAST(tp.y AS INTEGER), TRY_CAST(tp.mo AS INTEGER), 1))) ELSE 31 END
  OR TRY_CAST(tp.h AS INTEGER) NOT BETWEEN 1 AND 12
  OR TRY_CAST(tp.mi AS INTEGER) > 59 OR TRY_CAST(tp.s AS INTEGER) > 59)
