WITH latest AS (
SELECT * FROM care_records WHERE FY IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY StFCID, FY ORDER BY received_at DESC NULLS LAST, source_file DESC NULLS LAST, St DESC NULLS LAST, DOB DESC NULLS LAST, SEX DESC NULLS LAST, RaceEthn DESC NULLS LAST, EVERADPT DESC NULLS LAST, CLINDIS DESC NULLS LAST, MANREM DESC NULLS LAST, EmotDist DESC NULLS LAST, MR DESC NULLS LAST, VISHEAR DESC NULLS LAST, PHYDIS DESC NULLS LAST, OTHERMED DESC NULLS LAST, PHYABUSE DESC NULLS LAST, SEXABUSE DESC NULLS LAST, NEGLECT DESC NULLS LAST, AAPARENT DESC NULLS LAST, DAPARENT DESC NULLS LAST, CHILDIS DESC NULLS LAST, CHBEHPRB DESC NULLS LAST, PRTSDIED DESC NULLS LAST, PRTSJAIL DESC NULLS LAST, NOCOPE DESC NULLS LAST, ABANDMNT DESC NULLS LAST, RELINQSH DESC NULLS LAST, HOUSING DESC NULLS LAST, CURPLSET DESC NULLS LAST, TOTALREM DESC NULLS LAST, DISREASN DESC NULLS LAST, Entered DESC NULLS LAST, Exited DESC NULLS LAST, InAtEnd DESC NULLS LAST, DoDFCDt DESC NULLS LAST, TPRDate DESC NULLS LAST) = 1),
steps AS (
    SELECT b.St, a.EVERADPT AS from_code, b.EVERADPT AS to_code,
           EXISTS (SELECT 1 FROM latest p WHERE p.StFCID = b.StFCID AND p.FY < b.FY AND p.DISREASN = 3) AS adopted
    FROM latest b JOIN latest a ON a.StFCID = b.StFCID
        AND a.FY = (SELECT max(FY) FROM latest p WHERE p.StFCID = b.StFCID AND p.FY < b.FY)),
totals AS (SELECT St, from_code, count(*) AS n FROM steps GROUP BY ALL)
SELECT s.St, s.from_code, s.to_code, count(*) AS n_steps, count(*) FILTER (adopted) AS n_after_adoption,
       count(*) / any_value(t.n) AS share
FROM steps s JOIN totals t ON s.St IS NOT DISTINCT FROM t.St AND s.from_code IS NOT DISTINCT FROM t.from_code
GROUP BY s.St, s.from_code, s.to_code
