-- uses: monthly_account_base, month_end_rows
SELECT ref_month,
  row_number() OVER (PARTITION BY ref_month ORDER BY exclude_reason, b.name_norm NULLS FIRST, keep_rank)
    AS list_position,
  company_code, company_name, b.name_norm, exclude_reason, b.plan_detail, group_size, keep_rank
FROM monthly_account_base b JOIN month_end_rows USING (ref_month, company_code)
WHERE signup_month = ref_month AND exclude_reason IS NOT NULL
