SELECT line_id,
       CASE WHEN n_fields < 5 THEN 'SHORT_LINE' WHEN ridership IS NULL THEN 'BAD_RIDERSHIP' ELSE 'EMPTY_PAYMENT' END AS reason,
       line
FROM stored_parsed WHERE n_fields < 5 OR ridership IS NULL OR payment_method = ''
