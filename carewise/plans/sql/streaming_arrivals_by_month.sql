WITH monthly AS (
    SELECT St, CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month_start, StFCID FROM care_records)
SELECT St, month_start, count(*) AS n_rows, count(DISTINCT StFCID) AS n_children FROM monthly GROUP BY St, month_start
