"""Generate small random edge-case tables. All data, including the malformed JSON, is synthetic.

Values are sampled from short lists of nulls, near matches and boundary values, so they collide often.
Every table is skewed, with about a third of its rows on one hot key. One event and one response are
heavily duplicated.
"""

import json
from datetime import datetime, timedelta
from random import Random

from funnelworks.dashboard.layout import MANUAL_METRICS, REQUIRED_KEYS, TREND_MEASURES
from funnelworks.launch import DEFAULT_LAUNCH
from funnelworks.plans.traffic import FORM_VIEWS, SITE_VIEW, STEP_EVENTS
from funnelworks.sources.pulls import CAMPAIGN_SERIES
from tests.support import rows

NUM_USERS = 240
SEGMENTS = ["direct", "direct", "direct", "north", "south", "South", "", "all", None]
FLOWS = [DEFAULT_LAUNCH.flow] * 6 + [
    "classic_flow",
    "classic_flow",
    DEFAULT_LAUNCH.flow.upper(),
    None,
]
BOUNDARY_TIMESTAMPS = [
    rows.LAUNCH,
    rows.JUST_BEFORE_LAUNCH,
    rows.AS_OF,
    "2026-05-01 00:00",
    "2026-07-01 00:00",
    "2026-07-19 22:00",
    "2026-10-04 02:30",
    "2026-10-25 22:30",
    "2026-12-31 23:59:59.999999",
    "2027-01-05 05:59:59.999999",
    "2027-01-05 23:30",
    "2027-01-06 00:00",
    "2027-01-08 06:00",
]
PROPS = [
    '{"platform":"ios","channel":"search"}',
    '{"platform":"ios","channel":"social","app":{"version":"3.0"}}',
    ' {"channel":"", "platform":"\\u0069os"} ',
    '{"platform":"android","channel":"email"}',
    '{"platform":"ios","channel":7}',
    '{"platform":"ios","channel":{"name":"search"}}',
    '{"Platform":"ios","app":{"platform":"ios","channel":"nested"}}',
    '{"platform":"ios","channel":"search"} and more',
    '[{"platform":"ios","channel":"search"}]',
    '{"platform":"ios","chan',
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "<html>",
    '{"items":[',
    '{"items":{}}',
    '{"form":7}{}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all source tables, deterministically for a given seed."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "users": [generator.user(user_id) for user_id in range(1, NUM_USERS)]
        + [rows.user(NUM_USERS)],
        "subscriptions": [generator.subscription() for _ in range(330)],
        "meetings": [generator.meeting(meeting_id) for meeting_id in range(360)],
        "prescriptions": [
            rows.prescription(generator.user_id(), generator.time()) for _ in range(200)
        ],
        "device_tokens": [generator.device() for _ in range(150)],
        "health_profiles": [generator.profile() for _ in range(330)],
        "product_events": generator.with_copies(
            [e for _ in range(450) for e in generator.visit()], 150
        ),
        "form_responses": generator.with_copies(
            [generator.response(n) for n in range(200)], 100
        ),
        "campaigns": [
            rows.campaign(
                1, journey_position=2, description='Say "hola"\\\n\tmañana 📱'
            ),
            rows.campaign(2),
            rows.campaign(4, journey_position=-1),
        ],
        "api_pulls": [generator.pull() for _ in range(500)],
        "published_metrics": [
            row
            for segment in ("all", "direct", "north", "closed")
            for run_id in range(1, 15 if segment == "direct" else 4)
            for row in generator.run(segment, run_id)
        ],
        "published_trend": [
            row
            for segment in ("all", "direct", "gone")
            for row in generator.trend(segment)
        ],
    }
    subscription_ids = [row["id"] for row in tables["subscriptions"]]
    return tables | {
        "api_pulls": tables["api_pulls"] + [generator.series() for _ in range(50)],
        "subscription_changes": generator.with_copies(
            [generator.change(subscription_ids) for _ in range(600)], 50
        ),
        "campaign_deliveries": [generator.delivery() for _ in range(6000)],
        "metric_corrections": [generator.correction() for _ in range(200)],
    }


class _EdgeCaseGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def hot_or(self, hot_key, regular_key):
        return self.choices([hot_key, regular_key, None], [7, 13, 1])[0]

    def known_time(self) -> datetime:
        if self.random() < 0.15:
            return rows.at(self.choice(BOUNDARY_TIMESTAMPS))
        return datetime(2026, 5, 20) + timedelta(hours=6 * self.randrange(950))

    def time(self) -> datetime | None:
        return self.known_time() if self.random() < 0.95 else None

    def user_id(self) -> int | None:
        return self.hot_or(NUM_USERS, self.randrange(-5, NUM_USERS))

    def email(self) -> str | None:
        base_email = f"ü{self.randrange(110)}@mail.example"
        edge_cases = [
            base_email.upper(),
            f" {base_email}",
            "",
            "a@Test.example",
            "a@test.example.invalid",
        ]
        regular_key = base_email if self.random() < 0.8 else self.choice(edge_cases)
        return self.hot_or(
            self.pick("desk@clinic.example", "Desk@clinic.example"), regular_key
        )

    def with_copies(
        self, originals: list[dict], num_first_row_copies: int
    ) -> list[dict]:
        duplicates = (
            self.sample(originals, len(originals) // 10)
            + [originals[0]] * num_first_row_copies
        )
        return self.sample(originals + duplicates, len(originals) + len(duplicates))

    def user(self, user_id: int) -> dict:
        return rows.user(
            user_id,
            email=self.email(),
            user_type=self.choice(["patient"] * 12 + ["staff", "Patient", None]),
            landing_source=self.choice(FLOWS),
            created_at=self.time(),
            segment=self.choice(SEGMENTS),
        )

    def subscription(self) -> dict:
        timestamps = {"created_at": self.time(), "trial_end_at": self.time()}
        return rows.trial(
            self.user_id(), active=self.pick(True, True, False, None), **timestamps
        )

    def meeting(self, meeting_id: int) -> dict:
        rescheduled_from = self.pick(
            meeting_id - 1, meeting_id - 1, self.randrange(400), meeting_id + 1
        )
        return rows.meeting(
            self.email(),
            id=meeting_id,
            state=self.choice(
                ["scheduled"] * 6 + ["canceled", "pending", "Scheduled", None]
            ),
            created_at=self.time(),
            starts_at=self.time(),
            user_no_show_at=self.pick(None, None, None, self.time()),
            rescheduled_from=self.hot_or(0, rescheduled_from) if meeting_id else None,
        )

    def device(self) -> dict:
        token = self.hot_or(
            "tablet", self.pick("", *[f"phone-{self.randrange(60)}"] * 9)
        )
        return rows.device(self.user_id(), token=token, created_at=self.time())

    def profile(self) -> dict:
        status = self.pick(
            "qualified", "qualified", "unqualified", "Qualified", "review", None
        )
        return rows.profile(
            self.user_id(), status, deleted_at=self.pick(None, None, self.time())
        )

    def visit(self) -> list[dict]:
        visitor_id = self.hot_or(-7, self.randrange(170))
        ts = self.known_time()
        visit_fields = {
            "landing_source": self.choice(FLOWS),
            "segment": self.choice(SEGMENTS),
        }
        names = [
            SITE_VIEW,
            self.choice(FORM_VIEWS),
            *STEP_EVENTS.values(),
            "help page view",
        ]
        events = []
        for name in names[: self.randint(1, len(names))]:
            ts += timedelta(minutes=self.pick(0, 0, 1, 1, 3, 10, 30, 30.0001, -2, 700))
            event_fields = {
                "received_at": ts + timedelta(hours=self.pick(0, 0, 0, 6, 30, 500)),
                "user_id": self.pick(None, self.user_id()),
                "props": self.choice(PROPS),
            }
            event_name = (
                name
                if self.random() < 0.9
                else self.pick(None, "", name.upper(), *names)
            )
            event_ts = ts if self.random() < 0.97 else None
            events.append(
                rows.event(
                    visitor_id, event_name, event_ts, **visit_fields, **event_fields
                )
            )
        return events

    def response(self, number: int) -> dict:
        conditions = [
            True,
            False,
            0,
            2,
            "",
            "Ninguno",
            "Asma",
            [],
            ["Ninguna"],
            ["Ninguno", None],
        ]
        entries = [
            rows.answer("legal_age", self.pick(True, True, True, False, "No")),
            rows.answer("abs_contraindications", self.choice(conditions)),
            rows.answer(
                self.pick("pregnancy_breastfeeding", None), self.pick(True, False, 1)
            ),
            rows.answer(
                self.pick("legal_age", "goal", "goal"), self.pick(True, False, None)
            ),
            rows.email_answer(self.email()),
            rows.variable("bmi", self.pick(26.9, 27, 29.99, 30, "26", None)),
            rows.variable("qualified", self.pick("yes", "no", "no", "Yes", 1)),
            rows.variable(self.pick("qualified", "score", None), "no"),
        ]
        valid_ts = (
            f"{self.known_time().isoformat()}{self.pick('Z', '+02:00', '-09:30')}"
        )
        invalid_ts = self.pick(
            None, "", "2026-02-30T10:00:00Z", "2026-8-1", f" {valid_ts}"
        )
        return rows.response(
            *self.sample(entries, self.randint(4, len(entries))),
            token=f"lead-{number}",
            submitted_at=valid_ts if self.random() < 0.9 else invalid_ts,
            segment=self.choice(SEGMENTS),
        ) | self.pick(
            *[{}] * 12, {"answers": None}, {"variables": None}, {"answers": [None]}
        )

    def count(self):
        return (
            self.randrange(50)
            if self.random() < 0.98
            else self.pick(None, "3", 2.5, True)
        )

    def reply(self, endpoint: str) -> dict:
        if endpoint == "form_insights":
            visits = [self.count() for _ in range(self.pick(0, 1, 2, 2))]
            return {"form": {"platforms": [{"unique_visits": n} for n in visits]}}
        if endpoint == "form_pages":
            items = [
                self.response(self.pick(0, self.randrange(150, 260))) for _ in range(3)
            ]
            return {
                "items": [
                    *items,
                    self.pick(None, 5, {"token": 5, "answers": "none"}, {}),
                ]
            }
        if endpoint == "event_series":
            days = [
                "2026-07-19",
                "2026-07-20",
                "2026-07-21",
                "2027-01-06",
                "2026-7-20",
                "today",
            ]
            names = self.sample(
                [SITE_VIEW, *FORM_VIEWS, *STEP_EVENTS.values(), "other"], 2
            )
            values = {
                name: {day: self.count() for day in self.sample(days, 3)}
                for name in names
            }
            return {"data": {"values": values}}
        names = self.sample([*CAMPAIGN_SERIES, "bounced"], 6)
        series = {
            name: [self.count() for _ in range(self.pick(0, 1, 3))] for name in names
        }
        return {
            "metric": {
                "series": series | {names[0]: self.pick(None, [None] + [1] * 45, 7)}
            }
        }

    def pull(self) -> dict:
        endpoints = [
            "form_insights",
            "campaign_metrics",
            "form_pages",
            "event_series",
            "other",
        ]
        endpoint = self.choices(endpoints, [10, 7, 2, 3, 1])[0]
        body = json.dumps(self.reply(endpoint), ensure_ascii=self.pick(True, False))
        status = self.choice([200] * 15 + [None, 404, 429, 503])
        return rows.pull(
            endpoint,
            (
                body
                if self.random() < 0.9
                else self.pick(body[:-1], f"{body}x", *MALFORMED_BODIES)
            ),
            segment=self.pick("all", "all", "direct", "north", "unknown"),
            campaign_id=(
                self.pick(1, 1, 2, 3, None) if endpoint == "campaign_metrics" else None
            ),
            fetched_at=datetime(2026, 12, 25)
            + timedelta(hours=12 * self.randrange(22)),
            http_status=status,
            error_text=None if status == 200 else self.pick("é" * 200, "busy", None),
        )

    def series(self) -> dict:
        name = self.choice([SITE_VIEW, *FORM_VIEWS, *STEP_EVENTS.values()])
        counts = {self.known_time().date().isoformat(): self.count() for _ in range(3)}
        segment = self.pick("all", "all", "all", "direct", "direct", "unknown")
        return rows.event_series_pull(
            name, counts, segment=segment, http_status=self.pick(200, 200, 503)
        )

    def change(self, subscription_ids: list[int]) -> dict:
        subscription_id = self.hot_or(
            subscription_ids[0], self.choice([*subscription_ids, 5])
        )
        return rows.change(
            subscription_id, self.pick(True, True, False, None), self.time()
        )

    def delivery(self) -> dict:
        return rows.delivery(
            self.pick(428, 428, 405, 409, 415, 1, None), self.email(), self.time()
        )

    def correction(self) -> dict:
        block = self.pick("funnel", "funnel", "funnel", "cohort", "marker", "Funnel")
        return rows.correction(
            block,
            self.pick(
                "accounts",
                "completed",
                "qualified",
                "no_show_rate",
                "sub_qual",
                "stamp",
            ),
            self.pick(0, 1, 7.5, 9000.9, -3, None, float("nan")),
            segment=self.pick("all", "all", "direct", "south", "gone", "misspelt"),
            side=self.pick("new", "new", "old"),
            entered_at=self.pick(
                "2027-01-03 05:59", "2027-01-03 06:00", "2027-01-04", rows.AS_OF
            ),
        )

    def run(self, segment: str, run_id: int) -> list[dict]:
        metrics_by_block = {
            **REQUIRED_KEYS,
            "cohort": ("trials", "sub_qual", *MANUAL_METRICS),
            "notes": ("x",),
        }
        values = [0, 0.5, 3, 3, 40.9, 5000.7, -2, None, float("nan"), float("inf")]
        return [
            rows.metric(
                run_id, block, name, self.choice(values), segment=segment, side=side
            )
            for block, names in metrics_by_block.items()
            for name in names
            for side in self.pick(["new"], ["new"], ["new", "old"], ["new", "new"], [])
        ]

    def trend(self, segment: str) -> list[dict]:
        return [
            rows.trend_row(
                DEFAULT_LAUNCH.start + timedelta(days=offset),
                segment=segment,
                side=side,
            )
            | {
                name: self.pick(0, 8, 9, 10, 11, 12, 40, None)
                for name in TREND_MEASURES
            }
            for offset in (*range(-3, 45), 170, 300)
            for side in self.sample(["new", "old", "New"], self.pick(0, 2, 3, 3))
        ]
