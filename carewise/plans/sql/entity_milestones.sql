WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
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
SELECT h.StFCID, h.FY, h.reentered, m.FY_entry, m.FY_adopt, m.FY_reentry
FROM hist h JOIN miles m ON h.StFCID = m.StFCID
