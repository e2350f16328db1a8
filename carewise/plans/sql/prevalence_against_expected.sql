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
aged AS (
    SELECT *, FY - year(coalesce(try_strptime(DOB, '%Y-%m-%d'), try_strptime(DOB, '%Y/%m/%d'),
                                 try_strptime(DOB, '%Y%m%d'))) AS age
    FROM baseline),
longed AS (
    SELECT population, St, age, variable, number
    FROM (SELECT population, St, age, MR, CLINDIS, VISHEAR, EmotDist, OTHERMED, MANREM, CHBEHPRB, PHYDIS, CHILDIS, PHYABUSE, SEXABUSE, NEGLECT, RELINQSH, ABANDMNT, PRTSDIED, PRTSJAIL, HOUSING, NOCOPE, AAPARENT, DAPARENT, CURPLSET FROM aged)
    UNPIVOT INCLUDE NULLS (number FOR variable IN (MR, CLINDIS, VISHEAR, EmotDist, OTHERMED, MANREM, CHBEHPRB, PHYDIS, CHILDIS, PHYABUSE, SEXABUSE, NEGLECT, RELINQSH, ABANDMNT, PRTSDIED, PRTSJAIL, HOUSING, NOCOPE, AAPARENT, DAPARENT, CURPLSET))),
strata AS (
    SELECT variable, St, age,
           count(*) FILTER (population = 'everadopted') AS n_in, count(*) FILTER (population = 'allfoster') AS n_out,
           count(*) FILTER (population = 'everadopted' AND number = 1) AS ones_in,
           count(*) FILTER (population = 'allfoster' AND number = 1) AS ones_out
    FROM longed GROUP BY variable, St, age),
totals AS (
    SELECT variable, CAST(coalesce(sum(n_in) FILTER (n_in > 0 AND n_out > 0), 0) AS BIGINT) AS n_rows,
           CAST(coalesce(sum(ones_in) FILTER (n_in > 0 AND n_out > 0), 0) AS BIGINT) AS observed,
           coalesce(sum(n_in * ones_out / n_out) FILTER (n_in > 0 AND n_out > 0), 0) AS expected
    FROM strata GROUP BY variable)
SELECT *, observed / nullif(expected, 0) AS ratio,
       CASE WHEN observed > 0 THEN observed / nullif(expected, 0) * exp(-1.959964 / sqrt(observed)) END AS lower_95,
       CASE WHEN observed > 0 THEN observed / nullif(expected, 0) * exp(1.959964 / sqrt(observed)) END AS upper_95
FROM totals
