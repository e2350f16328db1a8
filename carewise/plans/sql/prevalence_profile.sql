WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
longed AS (
    SELECT variable, CAST(number AS INTEGER) AS number
    FROM panel UNPIVOT INCLUDE NULLS (number FOR variable IN (MR, CLINDIS, VISHEAR, EmotDist, OTHERMED, MANREM, CHBEHPRB, PHYDIS, CHILDIS, SEX, PHYABUSE, SEXABUSE, NEGLECT, RELINQSH, ABANDMNT, PRTSDIED, PRTSJAIL, HOUSING, NOCOPE, AAPARENT, DAPARENT, RaceEthn, DISREASN, CURPLSET))),
counts AS (SELECT variable, number, count(*) AS n FROM longed GROUP BY ALL)
SELECT variable, CAST(sum(n) OVER (PARTITION BY variable) AS BIGINT) AS total, number, n,
       n / sum(n) OVER (PARTITION BY variable) AS prop
FROM counts
