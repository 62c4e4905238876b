-- uses: company_state_history
SELECT * FROM company_state_history WHERE valid_from <= '2026-11-18'
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY company_seq)
