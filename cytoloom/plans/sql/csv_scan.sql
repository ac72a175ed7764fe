WITH $sheet_records
FROM records
