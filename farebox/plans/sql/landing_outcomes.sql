-- Every non-header landing row with its fields, parsed values and outcome,
-- stated without the Spark code's regular expressions: fields come from the
-- quote-separated segments (a comma separates when the segments after it
-- hold an even number of quotes), times from date arithmetic and
-- date_trunc, integers from a full-match test and a range check.
WITH landing_rows AS (
  SELECT line_id, source_file, line_no, received_at, line,
         string_split(line, '"') AS segs
  FROM ridership_lines
  WHERE NOT starts_with(line, 'transit_timestamp')
),
split_rows AS (
  SELECT * EXCLUDE (segs),
         string_split(array_to_string(list_transform(segs, lambda s, i:
             CASE WHEN (len(segs) - i) % 2 = 0 THEN replace(s, ',', chr(57344)) ELSE s END), '"'),
           chr(57344)) AS fields
  FROM landing_rows
),
trimmed AS (
  SELECT *, len(fields) AS n_fields,
         list_transform(fields, lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
  FROM split_rows
),
normalized AS (
  SELECT *,
         list_transform(list_transform(t, lambda f: CASE WHEN starts_with(f, '"') THEN substr(f, 2) ELSE f END),
                        lambda f: CASE WHEN ends_with(f, '"') THEN left(f, length(f) - 1) ELSE f END) AS nf
  FROM trimmed
),
picked AS (
  SELECT line_id, source_file, line_no, received_at, line, fields, n_fields, nf,
         CASE WHEN n_fields >= 12 THEN nf[1] END AS time_text,
         CASE WHEN n_fields >= 12 THEN nf[3] END AS station,
         CASE WHEN n_fields >= 12 THEN nf[6] END AS payment,
         CASE WHEN n_fields >= 12 THEN nf[7] END AS fare,
         CASE WHEN n_fields >= 12 THEN nf[8] END AS rid_text
  FROM normalized
),
timed AS (
  SELECT *,
    regexp_extract(time_text, '^[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4})/[ \t]*([0-9]{1,4}) [ \t]*([0-9]{1,4}):[ \t]*([0-9]{1,4}):[ \t]*([0-9]{1,4}) ([AaPp][Mm])',
                   ['mo', 'd', 'y', 'h', 'mi', 's', 'ap']) AS tp
  FROM picked
),
parsed_rows AS (
  SELECT *,
    CASE WHEN tp.mo <> '' THEN
      make_timestamp(TRY_CAST(tp.y AS INTEGER), 1, 1, 0, 0, 0)
        + to_months(TRY_CAST(tp.mo AS INTEGER) - 1)
        + to_days(TRY_CAST(tp.d AS INTEGER) - 1)
        + to_hours((CASE WHEN TRY_CAST(tp.h AS INTEGER) = 12 THEN 0 ELSE TRY_CAST(tp.h AS INTEGER) END)
                   + (CASE WHEN upper(tp.ap) = 'PM' THEN 12 ELSE 0 END))
        + to_minutes(TRY_CAST(tp.mi AS INTEGER))
        + to_seconds(TRY_CAST(tp.s AS INTEGER))
    END AS parsed,
    CASE WHEN regexp_full_match(rid_text, '[+-]?[0-9]+') THEN try_cast(rid_text AS BIGINT) END AS rid_wide
  FROM timed
),
flagged AS (
  SELECT *,
    date_trunc('hour', parsed) AS hour,
    CASE WHEN rid_wide BETWEEN -2147483648 AND 2147483647 THEN CAST(rid_wide AS INTEGER) END AS ridership,
    (station IS NULL OR regexp_full_match(station, '[\x00-\x20]*') OR lower(station) IN ('null', 'none')) AS station_missing,
    (payment IS NULL OR regexp_full_match(payment, '[\x00-\x20]*') OR lower(payment) IN ('null', 'none')) AS payment_missing,
    (fare IS NULL OR regexp_full_match(fare, '[\x00-\x20]*') OR lower(fare) IN ('null', 'none')) AS fare_missing,
    (rid_text IS NULL OR regexp_full_match(rid_text, '[\x00-\x20]*') OR lower(rid_text) IN ('null', 'none')) AS ridership_missing,
    (n_fields < 12 OR parsed IS NULL) AS bad_time
  FROM parsed_rows
),
classified AS (
  SELECT *,
    CASE WHEN station_missing THEN 'INVALID_STATION_ID'
         WHEN ridership_missing OR ridership IS NULL OR ridership <= 0 THEN 'INVALID_RIDERSHIP'
         WHEN payment_missing THEN 'NULL_PAYMENT_METHOD'
         WHEN fare_missing THEN 'NULL_FARE_CLASS_CATEGORY'
         ELSE 'VALID_RECORDS' END AS rest_outcome,
    CASE WHEN bad_time THEN 'INVALID_TIMESTAMP'
         WHEN year(parsed) <> 2024 THEN 'FILTERED_WRONG_YEAR'
         WHEN station_missing THEN 'INVALID_STATION_ID'
         WHEN ridership_missing OR ridership IS NULL OR ridership <= 0 THEN 'INVALID_RIDERSHIP'
         WHEN payment_missing THEN 'NULL_PAYMENT_METHOD'
         WHEN fare_missing THEN 'NULL_FARE_CLASS_CATEGORY'
         ELSE 'VALID_RECORDS' END AS outcome
  FROM flagged
),
cleaned AS (
  SELECT DISTINCT hour AS "timestamp", station AS station_complex_id, payment AS payment_method,
         fare AS fare_class_category, ridership
  FROM classified WHERE outcome = 'VALID_RECORDS'
),
cleaned_all_years AS (
  SELECT DISTINCT hour AS "timestamp", station AS station_complex_id, payment AS payment_method,
         fare AS fare_class_category, ridership
  FROM classified WHERE NOT bad_time AND rest_outcome = 'VALID_RECORDS'
),
hourly AS (
  SELECT station_complex_id, "timestamp", CAST(sum(ridership) AS BIGINT) AS total_ridership
  FROM cleaned GROUP BY ALL
),
daily AS (
  SELECT CAST("timestamp" AS DATE) AS service_date, station_complex_id,
         CAST(sum(ridership) AS BIGINT) AS total_ridership, count(*) AS readings
  FROM cleaned GROUP BY ALL
),
station_hourly AS (
  SELECT "timestamp", station_complex_id, payment_method, CAST(sum(ridership) AS BIGINT) AS total_ridership
  FROM cleaned GROUP BY ALL
),
system_hourly AS (
  SELECT "timestamp", CAST(sum(ridership) AS BIGINT) AS total_ridership,
         count(DISTINCT station_complex_id) AS stations
  FROM cleaned GROUP BY ALL
),
stored_fields AS (
  SELECT line_id, line, string_split(line, ',') AS f FROM cleaned_lines
),
stored_parsed AS (
  SELECT line_id, line, f[1] AS "timestamp", f[2] AS station_complex_id, f[3] AS payment_method,
         len(f) AS n_fields,
         CASE WHEN len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
                   AND try_cast(f[5] AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(f[5] AS INTEGER) END AS ridership
  FROM stored_fields
)
