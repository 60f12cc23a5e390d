FROM (VALUES
    ('reg_started', 'web registration started'),
    ('otp_sent', 'web otp sent'),
    ('otp_verified', 'web otp verified'),
    ('reg_completed', 'web registration completed'),
    ('name_started', 'name collection on web started'),
    ('name_completed', 'name collection on web completed')
) steps(step, event_name)
