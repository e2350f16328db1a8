WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
timed AS (SELECT St, FY, epoch_us(received_at) - epoch_us(make_timestamp(FY, 10, 1, 0, 0, 0)) AS delay_us FROM panel)
SELECT St, FY, count(*) AS n_rows, count(*) FILTER (WHERE delay_us > 180 * 86400000000) AS n_late,
       CAST(floor(max(delay_us) / 86400000000) AS BIGINT) AS max_delay_days
FROM timed GROUP BY St, FY
