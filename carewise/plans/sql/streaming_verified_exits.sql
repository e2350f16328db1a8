SELECT StFCID, FY, St, received_at FROM care_records WHERE FY IS NOT NULL AND DISREASN = 3 AND InAtEnd = 0 AND Exited = 1 AND DoDFCDt <> '' AND TPRDate <> ''
