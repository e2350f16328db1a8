WITH panel AS (SELECT * FROM care_records WHERE FY IS NOT NULL),
counts AS (
    SELECT St, FY, count(*) AS n_rows, count(DISTINCT StFCID) AS n_children,
           count(*) FILTER (WHERE Entered = 1) AS n_entered, count(*) FILTER (WHERE Exited = 1) AS n_exited,
           count(*) FILTER (WHERE DISREASN = 3) AS n_adopted
    FROM panel GROUP BY St, FY)
SELECT c.St, c.FY, s.state_name, c.n_rows, c.n_children, c.n_entered, c.n_exited, c.n_adopted
FROM counts c LEFT JOIN (SELECT DISTINCT st, state_name FROM state_codes) s ON c.St = s.st
