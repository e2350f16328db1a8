WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
keyed AS (SELECT StFCID, FY, max(received_at) AS latest FROM panel GROUP BY StFCID, FY HAVING count(*) >= 2),
cand AS (SELECT p.StFCID, p.FY, p.received_at = k.latest AS is_latest, CAST(p.St AS VARCHAR) AS St, CAST(p.DOB AS VARCHAR) AS DOB, CAST(p.SEX AS VARCHAR) AS SEX, CAST(p.RaceEthn AS VARCHAR) AS RaceEthn, CAST(p.EVERADPT AS VARCHAR) AS EVERADPT, CAST(p.CLINDIS AS VARCHAR) AS CLINDIS, CAST(p.MANREM AS VARCHAR) AS MANREM, CAST(p.EmotDist AS VARCHAR) AS EmotDist, CAST(p.MR AS VARCHAR) AS MR, CAST(p.VISHEAR AS VARCHAR) AS VISHEAR, CAST(p.PHYDIS AS VARCHAR) AS PHYDIS, CAST(p.OTHERMED AS VARCHAR) AS OTHERMED, CAST(p.PHYABUSE AS VARCHAR) AS PHYABUSE, CAST(p.SEXABUSE AS VARCHAR) AS SEXABUSE, CAST(p.NEGLECT AS VARCHAR) AS NEGLECT, CAST(p.AAPARENT AS VARCHAR) AS AAPARENT, CAST(p.DAPARENT AS VARCHAR) AS DAPARENT, CAST(p.CHILDIS AS VARCHAR) AS CHILDIS, CAST(p.CHBEHPRB AS VARCHAR) AS CHBEHPRB, CAST(p.PRTSDIED AS VARCHAR) AS PRTSDIED, CAST(p.PRTSJAIL AS VARCHAR) AS PRTSJAIL, CAST(p.NOCOPE AS VARCHAR) AS NOCOPE, CAST(p.ABANDMNT AS VARCHAR) AS ABANDMNT, CAST(p.RELINQSH AS VARCHAR) AS RELINQSH, CAST(p.HOUSING AS VARCHAR) AS HOUSING, CAST(p.CURPLSET AS VARCHAR) AS CURPLSET, CAST(p.TOTALREM AS VARCHAR) AS TOTALREM, CAST(p.DISREASN AS VARCHAR) AS DISREASN, CAST(p.Entered AS VARCHAR) AS Entered, CAST(p.Exited AS VARCHAR) AS Exited, CAST(p.InAtEnd AS VARCHAR) AS InAtEnd, CAST(p.DoDFCDt AS VARCHAR) AS DoDFCDt, CAST(p.TPRDate AS VARCHAR) AS TPRDate
         FROM panel p JOIN keyed k ON p.StFCID = k.StFCID AND p.FY = k.FY),
longed AS (SELECT StFCID, FY, is_latest, column_name, value
           FROM cand UNPIVOT INCLUDE NULLS (value FOR column_name IN (St, DOB, SEX, RaceEthn, EVERADPT, CLINDIS, MANREM, EmotDist, MR, VISHEAR, PHYDIS, OTHERMED, PHYABUSE, SEXABUSE, NEGLECT, AAPARENT, DAPARENT, CHILDIS, CHBEHPRB, PRTSDIED, PRTSJAIL, NOCOPE, ABANDMNT, RELINQSH, HOUSING, CURPLSET, TOTALREM, DISREASN, Entered, Exited, InAtEnd, DoDFCDt, TPRDate))),
vals AS (SELECT StFCID, FY, column_name, value, bool_or(is_latest) AS in_latest FROM longed GROUP BY ALL),
per_column AS (
    SELECT StFCID, FY, column_name, count(*) AS n_values, count(*) FILTER (WHERE in_latest) AS n_latest,
           max(value) FILTER (WHERE in_latest) AS latest_value
    FROM vals GROUP BY StFCID, FY, column_name)
SELECT StFCID, FY, column_name, n_values, CASE WHEN n_latest = 1 THEN latest_value END AS latest_value
FROM per_column WHERE n_values > 1
