SELECT StFCID, FY, St, substr(StFCID, 1, 2) AS id_prefix
FROM care_records WHERE St IS DISTINCT FROM substr(StFCID, 1, 2)
