WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
years AS (SELECT StFCID, FY, bool_or(coalesce(DISREASN = 3, false)) AS adopted FROM panel GROUP BY StFCID, FY),
runs AS (SELECT *, FY - row_number() OVER (PARTITION BY StFCID ORDER BY FY) AS run FROM years),
stays AS (SELECT StFCID, min(FY) AS first_fy, max(FY) AS last_fy, bool_or(adopted) AS adopted FROM runs GROUP BY StFCID, run)
SELECT StFCID, CAST(row_number() OVER (PARTITION BY StFCID ORDER BY first_fy) AS INTEGER) AS stay_no, first_fy, last_fy,
       last_fy - first_fy + 1 AS n_years,
       first_fy - lag(last_fy) OVER (PARTITION BY StFCID ORDER BY first_fy) - 1 AS gap_before,
       CAST(adopted AS INTEGER) AS adopted_exit
FROM stays
