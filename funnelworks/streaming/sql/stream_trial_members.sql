SELECT email, subscription_id, bucket FROM ${trial_cohort_members}
