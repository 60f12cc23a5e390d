SELECT segment, campaign_id, campaign_name, pull_id, sent, delivered, opened, clicked, converted, unsubscribed
FROM ${campaign_last_good} JOIN campaigns USING (campaign_id)
WHERE pull_id IS NOT NULL
