WITH f AS (SELECT source_file, min(line_no) AS first_no, arg_min(line, line_no) AS first_line FROM ridership_lines GROUP BY 1)
SELECT f.source_file,
       CASE WHEN first_line = 'transit_timestamp,transit_mode,station_complex_id,station_complex,borough,payment_method,fare_class_category,ridership,transfers,latitude,longitude,Georeference' THEN 'OK'
            WHEN first_line = chr(65279) || 'transit_timestamp,transit_mode,station_complex_id,station_complex,borough,payment_method,fare_class_category,ridership,transfers,latitude,longitude,Georeference' THEN 'BOM'
            WHEN first_line = '"transit_timestamp","transit_mode","station_complex_id","station_complex","borough","payment_method","fare_class_category","ridership","transfers","latitude","longitude","Georeference"' THEN 'QUOTED'
            ELSE 'OTHER' END AS status,
       (SELECT count(*) FROM ridership_lines r WHERE r.source_file = f.source_file AND r.line_no > f.first_no
          AND starts_with(r.line, 'transit_timestamp')) AS extra_headers
FROM f
