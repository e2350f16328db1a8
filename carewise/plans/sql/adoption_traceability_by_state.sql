WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
flagged AS (SELECT StFCID, St, FY FROM panel WHERE Entered = 1 AND EVERADPT = 1),
traced AS (
    SELECT DISTINCT f.StFCID, f.St FROM flagged f JOIN panel p
    ON p.StFCID = f.StFCID AND p.DISREASN = 3 AND p.FY < f.FY)
SELECT f.St, coalesce(f.St IN ('AZ', 'FL', 'HI', 'IN', 'KS', 'KY', 'LA', 'MN', 'MO', 'MS', 'MT', 'NE', 'NY', 'OR', 'TX', 'VT'), false) AS in_study,
       count(DISTINCT f.StFCID) AS n_flagged, count(DISTINCT t.StFCID) AS n_traced,
       count(DISTINCT t.StFCID) / count(DISTINCT f.StFCID) AS traced_share
FROM flagged f LEFT JOIN traced t ON f.StFCID = t.StFCID AND f.St IS NOT DISTINCT FROM t.St
GROUP BY f.St
