-- uses: month_end_rows
SELECT ref_month, company_code, ref_date, snapshot_date, is_grace, signup_date, pricing_plan, vehicle_count, user_count
FROM month_end_rows
