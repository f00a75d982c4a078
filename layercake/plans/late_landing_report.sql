-- DuckDB: late_landing_report, over the landing tables registered as views.
SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*) AS cart_rows,
       count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 12 HOUR) AS late_rows,
       CAST(floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM cart_feed GROUP BY 1
