SELECT *, round_even(numerator / CASE denominator WHEN 0 THEN 1 ELSE denominator END * 1000, 0) / 10 AS pct
FROM (
    SELECT unnest(['form', 'activation', 'booking', 'app']) AS rate,
           unnest([completed, trials, booked, installed]) AS numerator,
           unnest([opened, eligible, eligible, eligible]) AS denominator
    FROM ${eligibility_report}, ${account_funnel}
)
