SELECT DISTINCT StFCID FROM care_records WHERE FY IS NOT NULL AND EVERADPT = 3
