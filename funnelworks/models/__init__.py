"""Models trained on the funnel tables: two risk scores, a sign-up forecast and visitor clusters."""
