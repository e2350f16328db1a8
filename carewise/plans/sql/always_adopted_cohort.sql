WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
firsts AS (SELECT StFCID, min(FY) AS min_fy, max(FY) AS max_fy FROM panel GROUP BY StFCID),
not_always AS (SELECT DISTINCT StFCID FROM panel WHERE EVERADPT IS DISTINCT FROM 1),
always_adopted AS (SELECT StFCID FROM firsts WHERE StFCID NOT IN (SELECT StFCID FROM not_always)),
first_not_adopted AS (
    SELECT DISTINCT p.StFCID FROM panel p JOIN firsts f ON p.StFCID = f.StFCID AND p.FY = f.min_fy
    WHERE p.DISREASN <> 3),
no_prior AS (SELECT StFCID FROM always_adopted INTERSECT SELECT StFCID FROM first_not_adopted),
exits AS (
    SELECT StFCID, min(FY) AS first_exit_fy FROM panel
    WHERE DISREASN = 3 AND InAtEnd = 0 AND Exited = 1 AND DoDFCDt <> '' AND TPRDate <> ''
    GROUP BY StFCID),
seen_after AS (SELECT f.StFCID FROM firsts f JOIN exits e ON f.StFCID = e.StFCID WHERE f.max_fy > e.first_exit_fy),
prior AS (SELECT StFCID FROM no_prior UNION SELECT StFCID FROM seen_after)
SELECT StFCID FROM always_adopted
