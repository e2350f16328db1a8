-- Every child against every earlier adoption with the same birth date, sex and race.
WITH panel AS (
    SELECT *, coalesce(try_strptime(DOB, '%Y-%m-%d'), try_strptime(DOB, '%Y/%m/%d'), try_strptime(DOB, '%Y%m%d'))::DATE
        AS born
    FROM care_records WHERE FY IS NOT NULL),
spans AS (
    SELECT StFCID, min(FY) AS min_fy, max(FY) AS max_fy, bool_and(EVERADPT IS NOT DISTINCT FROM 1) AS always
    FROM panel GROUP BY StFCID),
children AS (
    SELECT DISTINCT s.StFCID, s.min_fy FROM spans s JOIN panel p ON p.StFCID = s.StFCID AND p.FY = s.min_fy
    WHERE s.always AND p.DISREASN <> 3),
exits AS (
    SELECT p.StFCID, min(FY) AS exit_fy FROM panel p
    WHERE DISREASN = 3 AND InAtEnd = 0 AND Exited = 1 AND DoDFCDt <> '' AND TPRDate <> '' GROUP BY p.StFCID),
candidates AS (SELECT e.* FROM exits e JOIN spans s ON s.StFCID = e.StFCID WHERE s.max_fy = e.exit_fy),
identities AS (
    SELECT DISTINCT StFCID, born, SEX, RaceEthn FROM panel
    WHERE born IS NOT NULL AND SEX IS NOT NULL AND RaceEthn IS NOT NULL),
pairs AS (
    SELECT DISTINCT c.StFCID, a.StFCID AS candidate
    FROM children c JOIN identities i ON i.StFCID = c.StFCID
    JOIN identities j ON j.born = i.born AND j.SEX = i.SEX AND j.RaceEthn = i.RaceEthn
    JOIN candidates a ON a.StFCID = j.StFCID AND a.exit_fy < c.min_fy)
SELECT c.StFCID, any_value(c.min_fy) AS first_fy, count(p.candidate) AS n_candidates,
    count(*) FILTER (WHERE substr(p.candidate, 1, 2) = substr(c.StFCID, 1, 2)) AS n_same_state,
    CASE WHEN count(p.candidate) = 1 THEN min(p.candidate) END AS only_candidate
FROM children c LEFT JOIN pairs p ON p.StFCID = c.StFCID GROUP BY c.StFCID
