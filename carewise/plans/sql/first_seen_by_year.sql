WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
firsts AS (SELECT StFCID, min(FY) AS min_fy FROM panel GROUP BY StFCID),
seen AS (SELECT DISTINCT p.FY, p.St, p.StFCID FROM panel p JOIN firsts f ON p.StFCID = f.StFCID AND p.FY = f.min_fy)
SELECT FY, St, count(*) AS n_children FROM seen GROUP BY FY, St
