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
    FROM hist GROUP BY StFCID),
snap AS (
    SELECT h.*, m.FY_entry, m.FY_adopt, m.FY_reentry,
           coalesce(try_strptime(h.DOB, '%Y-%m-%d'), try_strptime(h.DOB, '%Y/%m/%d'),
                    try_strptime(h.DOB, '%Y%m%d'))::DATE AS dob_date
    FROM hist h JOIN miles m ON h.StFCID = m.StFCID AND h.FY = m.FY_adopt),
aged AS (
    SELECT *, CAST(year(dob_date) AS INTEGER) AS YOB,
           FY_adopt - CAST(year(dob_date) AS INTEGER) AS age_at_adopt,
           FY_reentry - CAST(year(dob_date) AS INTEGER) AS age_at_reentry
    FROM snap),
spells AS (
    SELECT DISTINCT StFCID, substr(StFCID, 1, 2) AS St,
        CASE WHEN SEX = 1 THEN 'male' WHEN SEX IS NOT NULL THEN 'female' END AS SEX,
        RaceEthn, EVERADPT, CLINDIS, MANREM, EmotDist, MR, VISHEAR, PHYDIS, OTHERMED, PHYABUSE, SEXABUSE, NEGLECT, AAPARENT, DAPARENT, CHILDIS, CHBEHPRB, PRTSDIED, PRTSJAIL, NOCOPE, ABANDMNT, RELINQSH, HOUSING, TOTALREM, reentered,
        CASE WHEN RaceEthn = 1 THEN '1white' WHEN RaceEthn = 2 THEN 'black' WHEN RaceEthn = 7 THEN 'latino'
             ELSE 'other' END AS race,
        dob_date AS DOB, YOB, age_at_adopt, age_at_reentry,
        CASE WHEN age_at_adopt <= 2 THEN '0-2' WHEN age_at_adopt <= 6 THEN '3-6' WHEN age_at_adopt <= 10 THEN '7-10'
             WHEN age_at_adopt <= 13 THEN '11-13' WHEN age_at_adopt > 13 THEN '14+' END AS age_group,
        CASE WHEN age_at_reentry IS NULL THEN 18 - age_at_adopt ELSE age_at_reentry - age_at_adopt END
            AS year_since_adopt,
        FY_entry, FY_adopt, FY_reentry
    FROM aged),
model AS (
    SELECT * FROM spells WHERE year_since_adopt IS NOT NULL AND reentered IS NOT NULL AND age_at_adopt IS NOT NULL
        AND EmotDist IS NOT NULL AND SEX IS NOT NULL AND race IS NOT NULL AND St IS NOT NULL)
SELECT (SELECT count(*) FROM model) AS n, (SELECT count(*) FROM model WHERE reentered = 1) AS n_event,
       (SELECT count(*) FROM spells) - (SELECT count(*) FROM model) AS n_dropped
