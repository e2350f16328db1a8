WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
spans AS (SELECT StFCID, min(FY) AS min_fy, max(FY) AS max_fy, count(DISTINCT FY) AS n_years FROM panel GROUP BY StFCID)
SELECT p.StFCID, p.FY, s.min_fy, s.max_fy, s.n_years FROM panel p JOIN spans s ON p.StFCID = s.StFCID
