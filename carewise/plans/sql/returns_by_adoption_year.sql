WITH panel AS (SELECT * FROM care_records WHERE FY BETWEEN 2008 AND 2020),
adopted AS (SELECT StFCID, min(FY) AS FY_adopt FROM panel WHERE DISREASN = 3 AND St IN ('AZ', 'FL', 'HI', 'IN', 'KS', 'KY', 'LA', 'MN', 'MO', 'MS', 'MT', 'NE', 'NY', 'OR', 'TX', 'VT') AND StFCID IS NOT NULL GROUP BY StFCID),
children AS (
    SELECT a.StFCID, a.FY_adopt, min(p.FY) - a.FY_adopt AS years
    FROM adopted a LEFT JOIN panel p ON p.StFCID = a.StFCID AND p.Entered = 1 AND p.FY > a.FY_adopt
    GROUP BY a.StFCID, a.FY_adopt)
SELECT c.FY_adopt, CAST(y.n AS INTEGER) AS years_since, count(*) AS n_adopted,
       count(*) FILTER (c.years = y.n) AS n_returned, count(*) FILTER (c.years <= y.n) AS cum_returned,
       100.0 * count(*) FILTER (c.years <= y.n) / count(*) AS cum_rate
FROM children c JOIN range(1, 13) y(n) ON y.n <= 2020 - c.FY_adopt
GROUP BY c.FY_adopt, y.n
