"""Dashboard metric definitions and display order."""

METRIC_KEY = ("block", "metric", "side")

FUNNEL_STAGES = (
    "opened",
    "completed",
    "eligible",
    "not_eligible",
    "reg_started",
    "otp_sent",
    "otp_verified",
    "skipped_otp",
    "name_started",
    "name_completed",
    "accounts",
    "trials",
    "in_trial",
    "cancelled",
    "booked",
    "meeting_done",
    "qualified",
    "prescribed",
    "installed",
)

# Cumulative totals that should never decrease, so a sharp drop indicates a broken source.
GUARDED_STAGES = (
    "opened",
    "completed",
    "eligible",
    "accounts",
    "trials",
    "booked",
    "meeting_done",
)

STEPS = ("quiz", "registration", "otp", "name")
RATES = ("form", "activation", "booking", "app")
QUIZ_SLICES = ("eligible", "bmi_lt27", "bmi_2729", "contra", "under18", "pregnant")

# Cohort tree metrics that are entered manually for both sides and never computed by a run.
MANUAL_METRICS = ("no_show_rate", "days_to_consult")

# Marker rows have no value and indicate that a block is present. The stamp is written last.
BLOCK_MARKERS = ("cohort", "quiz", "quiz_total", "trend", "email")
STAMP = "stamp"

REQUIRED_KEYS = {
    "funnel": FUNNEL_STAGES,
    "step_started": STEPS,
    "rates": RATES,
    "marker": (*BLOCK_MARKERS, STAMP),
}

# Form views, site visitors, leads, eligible leads, accounts, a manually maintained metric, trials,
# and first bookings, consults and prescriptions.
TREND_MEASURES = ("op", "web", "ld", "el", "ac", "acr", "tr", "bk", "md", "rx")
LIVE_MEASURES = tuple(measure for measure in TREND_MEASURES if measure != "acr")

# Maps each daily measure to the funnel stage that its sum should reconcile with.
MEASURE_TO_STAGE = {
    "ld": "completed",
    "el": "eligible",
    "ac": "accounts",
    "tr": "trials",
    "bk": "booked",
    "md": "meeting_done",
    "rx": "prescribed",
}
