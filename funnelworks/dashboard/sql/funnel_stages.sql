SELECT place::INT AS position, stage
FROM unnest([
    'opened', 'completed', 'eligible', 'not_eligible', 'reg_started', 'otp_sent', 'otp_verified', 'skipped_otp',
    'name_started', 'name_completed', 'accounts', 'trials', 'in_trial', 'cancelled', 'booked', 'meeting_done',
    'qualified', 'prescribed', 'installed'
]) WITH ORDINALITY stages(stage, place)
