SELECT 'new' AS side, * FROM ${flow_accounts}
UNION ALL
SELECT 'old', * FROM ${patients}
WHERE landing_source IS DISTINCT FROM 'new_onboarding_flow'
  AND created_at >= '2026-05-01' AND created_at < '2026-07-01'
