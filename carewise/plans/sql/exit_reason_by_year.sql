WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
counts AS (SELECT FY, DISREASN, count(*) AS n FROM panel GROUP BY ALL),
labels AS (SELECT DISTINCT code, label FROM code_book WHERE variable = 'DISREASN')
SELECT c.FY, c.DISREASN, l.label, c.n, c.n / sum(c.n) OVER (PARTITION BY c.FY) AS share
FROM counts c LEFT JOIN labels l ON c.DISREASN = l.code
