FROM ${account_milestones}
UNPIVOT INCLUDE NULLS (reached_at FOR milestone IN (
    trial_at AS trial, booking_at AS booking, consult_at AS consult,
    prescription_at AS prescription, install_at AS install
))
