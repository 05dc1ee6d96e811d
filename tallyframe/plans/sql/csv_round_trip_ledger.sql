-- The chart of accounts as it comes back from CSV: every row kept, empty text read as NULL.
SELECT nullif(chapter, '') AS chapter, nullif(chapter_name, '') AS chapter_name, section_number, nullif(section_name, '') AS section_name, nullif(subsection_name, '') AS subsection_name, ledger1_account, nullif(ledger1_account_name, '') AS ledger1_account_name, ledger_account, nullif(ledger_account_name, '') AS ledger_account_name, nullif(characteristic, '') AS characteristic, nullif(start_date, '') AS start_date, nullif(end_date, '') AS end_date
FROM md_ledger_account_s
