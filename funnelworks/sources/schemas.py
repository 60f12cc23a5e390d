"""Declared schemas for all source tables. Timestamps are timezone-naive and represent UTC."""

FORM_RESPONSE = """
    token string, submitted_at string, segment string,
    answers array<struct<
        field: struct<ref: string>, type: string, boolean: boolean, choice: struct<label: string>,
        choices: struct<labels: array<string>>, number: double, text: string, email: string>>,
    variables array<struct<key: string, type: string, number: double, text: string>>"""

SCHEMAS = {
    "users": """id bigint, email string, user_type string, landing_source string,
        created_at timestamp_ntz, segment string""",
    "subscriptions": """id bigint, user_id bigint, active boolean, created_at timestamp_ntz,
        trial_end_at timestamp_ntz""",
    "meetings": """id bigint, user_email string, state string, created_at timestamp_ntz,
        starts_at timestamp_ntz, user_no_show_at timestamp_ntz, rescheduled_from bigint""",
    "prescriptions": "id bigint, patient_id bigint, issued_at timestamp_ntz",
    "device_tokens": "id bigint, user_id bigint, token string, created_at timestamp_ntz",
    "health_profiles": """id bigint, user_id bigint, qualification_status string,
        deleted_at timestamp_ntz""",
    "product_events": """event_id bigint, ts timestamp_ntz, received_at timestamp_ntz,
        visitor_id bigint, user_id bigint, event_name string, landing_source string,
        segment string, props string""",
    "form_responses": FORM_RESPONSE,
    "campaigns": """campaign_id bigint, journey_position int, campaign_name string,
        description string""",
    "api_pulls": """pull_id bigint, endpoint string, segment string, campaign_id bigint,
        event_name string, fetched_at timestamp_ntz, http_status int, error_text string,
        body string""",
    "published_metrics": """run_id bigint, segment string, block string, metric string,
        side string, metric_value double, refreshed_at timestamp_ntz""",
    "published_trend": """segment string, trend_date date, side string, op bigint, web bigint,
        ld bigint, el bigint, ac bigint, acr bigint, tr bigint, bk bigint, md bigint, rx bigint""",
    "metric_corrections": """correction_id bigint, segment string, block string, metric string,
        side string, metric_value double, entered_at timestamp_ntz""",
    "campaign_deliveries": """delivery_id bigint, campaign_id bigint, email string,
        sent_at timestamp_ntz, opened_at timestamp_ntz, clicked_at timestamp_ntz""",
    "subscription_changes": """change_id bigint, subscription_id bigint, active boolean,
        changed_at timestamp_ntz""",
}

# Account activity fact tables, and all tables from the two operational databases.
FACT_TABLES = ("subscriptions", "meetings", "prescriptions", "device_tokens")
DATABASE_TABLES = ("users", *FACT_TABLES, "health_profiles")
