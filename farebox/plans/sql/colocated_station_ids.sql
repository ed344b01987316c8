WITH described AS (
  SELECT DISTINCT line_id, station, nf[4] AS name, nf[5] AS district,
         CASE WHEN regexp_full_match(nf[10], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(nf[11], '-?[0-9]+(\.[0-9]+)?')
              THEN {'lat': CAST(nf[10] AS DOUBLE), 'lon': CAST(nf[11] AS DOUBLE)} END AS place
  FROM classified WHERE NOT bad_time AND rest_outcome = 'VALID_RECORDS'
),
names AS (
  SELECT station, arg_min(name, rank) AS name FROM (
    SELECT station, name, row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, name) AS rank
    FROM described WHERE NOT regexp_full_match(name, '[\x00-\x20]*') AND lower(name) NOT IN ('null', 'none') GROUP BY station, name) GROUP BY station
),
districts AS (
  SELECT station, arg_min(district, rank) AS district FROM (
    SELECT station, district, row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, district) AS rank
    FROM described WHERE NOT regexp_full_match(district, '[\x00-\x20]*') AND lower(district) NOT IN ('null', 'none') GROUP BY station, district) GROUP BY station
),
places AS (
  SELECT station, arg_min(place, rank) AS place FROM (
    SELECT station, place, row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, place.lat, place.lon) AS rank
    FROM described WHERE place IS NOT NULL GROUP BY station, place) GROUP BY station
),
all_ids AS (SELECT station_complex_id AS id FROM station_complexes UNION SELECT station FROM described),
complete_stations AS (
  SELECT id AS station_complex_id, coalesce(s.station_complex, n.name) AS station_complex, coalesce(s.borough, d.district) AS borough, s.daytime_routes,
         CASE WHEN (s.latitude IS NULL OR s.longitude IS NULL) AND place IS NOT NULL THEN place.lat ELSE s.latitude END AS latitude,
         CASE WHEN (s.latitude IS NULL OR s.longitude IS NULL) AND place IS NOT NULL THEN place.lon ELSE s.longitude END AS longitude,
         s.station_complex_id IS NULL AS added
  FROM all_ids LEFT JOIN station_complexes s ON s.station_complex_id = id
  LEFT JOIN names n ON n.station = id LEFT JOIN districts d ON d.station = id LEFT JOIN places p ON p.station = id
),
places_known AS (SELECT * FROM complete_stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.station_complex_id AS station_a, b.station_complex_id AS station_b,
         2 * 6371008.8 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS distance_m
  FROM places_known a JOIN places_known b ON a.station_complex_id < b.station_complex_id
)
SELECT station_a, station_b, distance_m,
       (SELECT count(*) FROM hourly x JOIN hourly y USING ("timestamp") WHERE x.station_complex_id = station_a AND y.station_complex_id = station_b) AS shared_hours
FROM pairs WHERE distance_m <= 200
