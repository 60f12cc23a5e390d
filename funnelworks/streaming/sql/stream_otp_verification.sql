SELECT code.event_id, code.visitor_id, code.ts AS sent_at, min(proof.ts) AS verified_at
FROM product_events code
LEFT JOIN (FROM product_events WHERE event_name = 'web otp verified') proof
       ON proof.visitor_id = code.visitor_id AND proof.ts BETWEEN code.ts AND code.ts + INTERVAL 10 MINUTE
WHERE code.event_name = 'web otp sent' AND code.visitor_id IS NOT NULL AND code.ts IS NOT NULL
GROUP BY ALL
