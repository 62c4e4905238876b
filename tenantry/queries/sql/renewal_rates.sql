-- uses: contract_renewals
SELECT coalesce(license_count <= 1, false) AS is_single_seat, member_trips > 0 AS members_drove,
  trips >= 5 AS reached_five, count(*) AS terms, count(*) FILTER (outcome = 'renewed') AS renewed,
  renewed / terms AS renewal_rate
FROM contract_renewals WHERE outcome <> 'open' GROUP BY 1, 2, 3
