SELECT * FROM care_records WHERE FY IS NOT NULL
