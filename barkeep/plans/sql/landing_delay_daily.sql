-- Per UTC fetch day: distinct payloads, those landed over 24 hours after the
-- fetch, and the longest fetch-to-landing delay in hours.
WITH one AS (
  SELECT DISTINCT payload_id, fetched_at, landed_at FROM quote_payloads
)
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
       count(*) AS payloads,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 > 24) AS late_payloads,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0) AS max_delay_hours
FROM one GROUP BY 1
