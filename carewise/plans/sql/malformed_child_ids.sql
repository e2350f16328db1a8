SELECT StFCID, count(*) AS n_rows, CAST(length(StFCID) AS INTEGER) AS n_chars
FROM care_records
WHERE NOT coalesce(regexp_full_match(StFCID, '[A-Z]{2}[0-9]{12}'), false)
GROUP BY StFCID
