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
baseline AS (
    SELECT CASE WHEN p.StFCID IN (SELECT StFCID FROM prior) THEN 'everadopted' ELSE 'allfoster' END AS population, p.*
    FROM panel p JOIN firsts f ON p.StFCID = f.StFCID AND p.FY = f.min_fy),
longed AS (
    SELECT population, variable, CAST(number AS INTEGER) AS number
    FROM baseline UNPIVOT INCLUDE NULLS (number FOR variable IN (MR, CLINDIS, VISHEAR, EmotDist, OTHERMED, MANREM, CHBEHPRB, PHYDIS, CHILDIS, SEX, PHYABUSE, SEXABUSE, NEGLECT, RELINQSH, ABANDMNT, PRTSDIED, PRTSJAIL, HOUSING, NOCOPE, AAPARENT, DAPARENT, RaceEthn, DISREASN, CURPLSET))),
counts AS (SELECT population, variable, number, count(*) AS n FROM longed GROUP BY ALL),
prevalence AS (
    SELECT population, variable, CAST(sum(n) OVER (PARTITION BY population, variable) AS BIGINT) AS total,
           number, n, n / sum(n) OVER (PARTITION BY population, variable) AS prop
    FROM counts),
ones AS (SELECT * FROM prevalence WHERE number = 1 AND variable NOT IN ('RaceEthn', 'SEX', 'DISREASN')),
per_variable AS (
    SELECT variable, avg(prop) AS mean_prop, min(prop) AS prop_min, max(prop) AS prop_max FROM ones GROUP BY variable),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY mean_prop, variable) AS INTEGER) AS rank FROM per_variable)
SELECT o.variable, o.population, o.prop, r.rank, r.prop_min, r.prop_max, printf('%.1f%%', o.prop * 100) AS label
FROM ones o JOIN ranked r ON o.variable = r.variable ORDER BY r.rank, o.population
