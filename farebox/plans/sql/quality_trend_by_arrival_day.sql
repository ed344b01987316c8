SELECT arrival_date, outcome, lines, lines / sum(lines) OVER (PARTITION BY arrival_date) AS share
FROM (SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, outcome, count(*) AS lines FROM classified GROUP BY ALL)
