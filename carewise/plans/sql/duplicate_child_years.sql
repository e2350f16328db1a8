WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
versions AS (SELECT StFCID, FY, count(*) AS copies FROM panel GROUP BY StFCID, FY, St, DOB, SEX, RaceEthn, EVERADPT, CLINDIS, MANREM, EmotDist, MR, VISHEAR, PHYDIS, OTHERMED, PHYABUSE, SEXABUSE, NEGLECT, AAPARENT, DAPARENT, CHILDIS, CHBEHPRB, PRTSDIED, PRTSJAIL, NOCOPE, ABANDMNT, RELINQSH, HOUSING, CURPLSET, TOTALREM, DISREASN, Entered, Exited, InAtEnd, DoDFCDt, TPRDate),
keyed AS (SELECT StFCID, FY, count(*) AS n_rows, max(received_at) AS latest_received FROM panel GROUP BY StFCID, FY)
SELECT k.StFCID, k.FY, k.n_rows, v.n_versions, v.n_versions > 1 AS conflicting, k.latest_received
FROM keyed k JOIN (SELECT StFCID, FY, count(*) AS n_versions FROM versions GROUP BY StFCID, FY) v
    ON k.StFCID = v.StFCID AND k.FY = v.FY
WHERE k.n_rows >= 2
