WITH tagged AS (
    SELECT CASE WHEN regexp_full_match(DOB, '[0-9]+-[0-9]+-[0-9]+') THEN 'dash'
                WHEN regexp_full_match(DOB, '[0-9]+/[0-9]+/[0-9]+') THEN 'slash'
                WHEN regexp_full_match(DOB, '[0-9]{8}') THEN 'compact'
                WHEN regexp_full_match(DOB, ' *') THEN 'empty'
                ELSE 'other' END AS layout,
           DOB
    FROM care_records),
parsed AS (
    SELECT layout, CASE layout WHEN 'dash' THEN try_strptime(DOB, '%Y-%m-%d') WHEN 'slash' THEN try_strptime(DOB, '%Y/%m/%d')
                               WHEN 'compact' THEN try_strptime(DOB, '%Y%m%d') END IS NOT NULL AS ok
    FROM tagged),
layouts AS (SELECT * FROM (VALUES ('dash'), ('slash'), ('compact'), ('empty'), ('other')) AS t(layout))
SELECT l.layout, count(p.layout) AS n_rows, count(*) FILTER (WHERE p.ok) AS n_parsed,
       count(p.layout) - count(*) FILTER (WHERE p.ok) AS n_failed
FROM layouts l LEFT JOIN parsed p ON l.layout = p.layout GROUP BY l.layout
