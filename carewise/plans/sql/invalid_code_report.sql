WITH longed AS (
    SELECT variable, code FROM (UNPIVOT (SELECT FY, SEX, RaceEthn, EVERADPT, CLINDIS, MANREM, EmotDist, MR, VISHEAR, PHYDIS, OTHERMED, PHYABUSE, SEXABUSE, NEGLECT, AAPARENT, DAPARENT, CHILDIS, CHBEHPRB, PRTSDIED, PRTSJAIL, NOCOPE, ABANDMNT, RELINQSH, HOUSING, CURPLSET, TOTALREM, DISREASN, Entered, Exited, InAtEnd FROM care_records) ON FY, SEX, RaceEthn, EVERADPT, CLINDIS, MANREM, EmotDist, MR, VISHEAR, PHYDIS, OTHERMED, PHYABUSE, SEXABUSE, NEGLECT, AAPARENT, DAPARENT, CHILDIS, CHBEHPRB, PRTSDIED, PRTSJAIL, NOCOPE, ABANDMNT, RELINQSH, HOUSING, CURPLSET, TOTALREM, DISREASN, Entered, Exited, InAtEnd INTO NAME variable VALUE code))
SELECT l.variable, l.code, count(*) AS n_rows
FROM longed l
WHERE l.variable IN (SELECT variable FROM code_book)
  AND NOT EXISTS (SELECT 1 FROM code_book b WHERE b.variable = l.variable AND b.code = l.code)
GROUP BY l.variable, l.code
