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
prior AS (SELECT StFCID FROM no_prior UNION SELECT StFCID FROM seen_after),

idx AS (SELECT * FROM panel WHERE St IN ('AZ', 'FL', 'HI', 'IN', 'KS', 'KY', 'LA', 'MN', 'MO', 'MS', 'MT', 'NE', 'NY', 'OR', 'TX', 'VT') AND FY <= 2010 AND DISREASN = 3),
anchors AS (SELECT StFCID, min(FY) AS anchor FROM idx GROUP BY StFCID),
returners AS (
    SELECT DISTINCT p.StFCID FROM panel p JOIN anchors a ON p.StFCID = a.StFCID
    WHERE p.Entered = 1 AND p.FY > a.anchor),
hist AS (
    SELECT p.*, a.anchor, CASE WHEN r.StFCID IS NULL THEN 0 ELSE 1 END AS reentered
    FROM panel p JOIN anchors a ON p.StFCID = a.StFCID LEFT JOIN returners r ON p.StFCID = r.StFCID),
miles AS (
    SELECT StFCID, min(FY) AS FY_entry, min(CASE WHEN DISREASN = 3 THEN FY END) AS FY_adopt,
           CASE WHEN max(reentered) = 1 THEN max(CASE WHEN Entered = 1 THEN FY END) END AS FY_reentry
    FROM hist GROUP BY StFCID)
SELECT f.StFCID,
    f.StFCID IN (SELECT StFCID FROM panel WHERE EVERADPT = 3) AS ever_undetermined,
    f.StFCID IN (SELECT StFCID FROM always_adopted) AS always_adopted,
    f.StFCID IN (SELECT StFCID FROM first_not_adopted) AS first_period_not_adopted,
    f.StFCID IN (SELECT StFCID FROM no_prior) AS no_prior_care,
    f.StFCID IN (SELECT StFCID FROM seen_after) AS seen_after_exit,
    f.StFCID IN (SELECT StFCID FROM prior) AS prior_outcome,
    f.StFCID IN (SELECT StFCID FROM anchors) AS index_adopted,
    f.StFCID IN (SELECT StFCID FROM returners) AS returned
FROM firsts f
