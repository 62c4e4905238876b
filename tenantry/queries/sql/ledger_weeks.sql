-- The weeks that the ledger covers.
-- uses: ledger_lines
SELECT DISTINCT (paid_date::DATE - ((dayofweek(paid_date) + 3) % 7)::INT) AS ledger_week FROM ledger_lines
  WHERE is_valid
