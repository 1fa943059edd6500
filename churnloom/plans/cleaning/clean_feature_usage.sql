-- uses: usage_rows
WITH cap AS (SELECT quantile_cont(error_count::DOUBLE, 0.99) FROM usage_rows)
SELECT * REPLACE (if(error_count > (FROM cap), (FROM cap), error_count) AS error_count) FROM usage_rows
