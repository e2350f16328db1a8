-- Every year's figures from scratch: all records received by the end of that year.
WITH years AS (SELECT DISTINCT year(received_at) AS year FROM care_records),
panel AS (
    SELECT y.year, r.* FROM years y JOIN care_records r ON year(r.received_at) <= y.year WHERE r.FY IS NOT NULL),
spans AS (
    SELECT year, StFCID, min(FY) AS min_fy, max(FY) AS max_fy, bool_and(EVERADPT IS NOT DISTINCT FROM 1) AS always
    FROM panel GROUP BY ALL),
no_prior AS (
    SELECT DISTINCT s.year, s.StFCID FROM spans s JOIN panel p ON p.year = s.year AND p.StFCID = s.StFCID
    WHERE s.always AND p.FY = s.min_fy AND p.DISREASN <> 3),
seen_after AS (
    SELECT DISTINCT s.year, s.StFCID FROM spans s JOIN panel p ON p.year = s.year AND p.StFCID = s.StFCID
    WHERE p.FY < s.max_fy AND p.DISREASN = 3 AND p.InAtEnd = 0 AND p.Exited = 1 AND p.DoDFCDt <> '' AND p.TPRDate <> ''),
anchors AS (
    SELECT year, StFCID, min(FY) AS anchor FROM panel
    WHERE St IN ('AZ', 'FL', 'HI', 'IN', 'KS', 'KY', 'LA', 'MN', 'MO', 'MS', 'MT', 'NE', 'NY', 'OR', 'TX', 'VT')
        AND FY <= 2010 AND DISREASN = 3
    GROUP BY ALL),
returners AS (
    SELECT DISTINCT a.year, a.StFCID FROM anchors a JOIN panel p ON p.year = a.year AND p.StFCID = a.StFCID
    WHERE p.Entered = 1 AND p.FY > a.anchor),
counts AS (
    SELECT y.year,
        (SELECT count(*) FROM panel p WHERE p.year = y.year) AS panel_rows,
        (SELECT count(*) FROM spans s WHERE s.year = y.year) AS children,
        (SELECT count(*) FROM (SELECT * FROM no_prior UNION SELECT * FROM seen_after) c WHERE c.year = y.year)
            AS prior_outcome,
        (SELECT count(*) FROM anchors a WHERE a.year = y.year) AS index_children,
        (SELECT count(*) FROM returners r WHERE r.year = y.year) AS returned
    FROM years y)
SELECT *, 100.0 * returned / nullif(index_children, 0) AS returned_pct FROM counts
