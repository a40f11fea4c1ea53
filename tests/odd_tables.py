"""Small, seeded synthetic tables covering the edge cases that the table constraints allow.

Values come from small pools, so ties, overlaps and exact boundaries are common. Keys are skewed: a single user,
subscription or id accounts for a third of its table's rows. The malformed JSON and feed fields are also synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from subtide.sources import tables

USER_IDS = [
    "busy",
    "",
    "U1",
    "u1",
    "u1 ",
    "ü",
    "😀",
    "～",
    *(f"u{number}" for number in range(2, 34)),
]
PRICES = {
    "free_m": "0",
    "a_m": "10.00",
    "b_m": "10.00",
    "big_m": "99999999.99",
    "refund_m": "-5.00",
    "idle_m": "7.77",
}
LABELS = [
    None,
    "",
    "NA",
    "EU",
    "eu",
    "EU ",
    'say "hi", twice',
    "製造",
    "two\nlines",
    "back\\slash",
]
PROPERTIES = [
    None,
    "",
    "{}",
    "null",
    '["feature"]',
    '[{"feature": "inside"}]',
    '{"feature": null}',
    '{"feature": ""}',
    '{"feature": 17}',
    '{"feature": true}',
    '{"Feature": "case"}',
    '{"context": {"feature": "deep"}}',
    '{"feature": "cut", "sour',
    '{"feature": "trailing"} text',
    '{"f\\u0065ature": "r\\u00e9sum\\u00e9"}',
    *(
        f'{{"source": "web", "feature": "{name}"}}'
        for name in ("a", "A", "b", "😀", "～", "résumé") * 3
    ),
]
# Month boundaries, a leap day, a US daylight saving transition, and dates around the default cutoffs.
DAYS = [
    date.fromisoformat(day)
    for day in """2023-12-31 2024-01-01 2024-01-14 2024-01-15 2024-01-31 2024-02-01 2024-02-29 2024-03-01 2024-03-10
    2024-03-31 2024-04-01 2024-06-30 2024-08-15 2024-09-30 2024-10-01 2024-10-02 2024-11-03 2024-11-30 2024-12-01
    2024-12-02 2024-12-31 2025-01-01 2025-01-20""".split()
]
DELIVERY_DAYS = [
    date(2024, 11, 3),
    date(2024, 12, 31),
    *(date(2025, 1, day) for day in (1, 2, 14, 15, 28, 29, 31)),
]
DELIVERY_DAYS += [date(2025, 2, day) for day in (1, 5, 6, 9, 10, 11)]
TIMES = [
    time(0),
    time(0, 30),
    time(1, 0, 0, 1),
    time(2, 30),
    time(3),
    time(9),
    time(23, 30),
    time.max,
]
DELAYS = [timedelta(hours=hours) for hours in (-30, 0, 1.5, 24, 72, 24 * 45)] + [
    timedelta(hours=24, microseconds=1)
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, probability=0.8):
        return value if self.random() < probability else None

    def skewed(self, pool):
        """Sample from the pool, forcing its first value a third of the time and occasionally an unknown value."""
        draw = self.random()
        return (
            pool[0] if draw < 1 / 3 else "unknown" if draw > 0.95 else self.choice(pool)
        )

    def moment(self, days):
        return datetime.combine(self.choice(days), self.choice(TIMES))

    def subscription(self, subscription_id):
        plan_id = self.choice([*list(PRICES)[:-1], "unknown"])
        status = self.choice(["active", "canceled", "canceled", "Canceled", "paused"])
        start = self.choice(DAYS)
        end = self.maybe(self.choice(DAYS[4:]))
        return (
            subscription_id,
            self.skewed(USER_IDS[:-1]),
            plan_id,
            start,
            end,
            status,
            None,
        )

    def event(self, event_id, days):
        name = self.choice(
            [
                "login",
                "feature_used",
                "feature_used",
                "export_report",
                "Feature_Used",
                "dashboard_view",
            ]
        )
        return (
            event_id,
            self.skewed(USER_IDS[:-3]),
            self.moment(days),
            name,
            self.choice(PROPERTIES),
        )

    def invoice(self, invoice_id, days, subscription_ids):
        issued_at = self.moment(days)
        amount = Decimal(
            self.choice(["0", "10.00", "10.00", "-10.00", "0.01", "99999999.99"])
        )
        paid_at, failed_at = (
            self.maybe(issued_at + self.choice(DELAYS), 0.55) for _ in range(2)
        )
        return (
            invoice_id,
            self.skewed(subscription_ids),
            amount,
            issued_at,
            paid_at,
            failed_at,
            self.choice(LABELS[:4]),
        )

    def ticket(self, ticket_id, days):
        created_at = self.moment(days)
        resolved_at = self.maybe(created_at + self.choice(DELAYS), 0.85)
        csat = self.choice([None, 0, 1, 3, 5, 10])
        return (
            ticket_id,
            self.skewed(USER_IDS),
            created_at,
            self.choice(LABELS),
            resolved_at,
            csat,
        )

    def feed_row(self, customer_id):
        def sample_field(typical_values, edge_cases):
            return (
                self.choice(edge_cases)
                if self.random() < 0.1
                else self.choice(typical_values)
            )

        days = [*map(str, DAYS), "2024-02-29 08:15:00", "2024-03-01T23:59:59"]
        malformed_days = [None, "", "2023-02-29", "2024-1-5", "soon", " 2024-01-01"]
        return (
            customer_id,
            self.choice(LABELS),
            self.choice(LABELS),
            sample_field(days, malformed_days),
            sample_field(
                ["Pro", "pro", " PRO\t", "Équipe", "ÉQUIPE", "Basic"],
                [None, "", " \t", f"Only {customer_id}"],
            ),
            sample_field(
                [None, "", "1.13", "1.14", "-2.5", "99999999.99", "7"],
                ["$5", "1,000", "1.234", "1e3", "5\n"],
            ),
            sample_field(["0", "1", "01", "2"], [None, "", "yes", "1.0"]),
            self.choice(days + malformed_days),
            self.choice(LABELS),
            sample_field([None, "", "0", "-1", "250"], ["71%", " 5"]),
            sample_field([None, "7", "999999999"], ["9999999999", "7.0"]),
        )

    def deliveries(self, rows):
        """Simulate incoming records with arrival metadata, random nulls and exact duplicates, in random order."""
        arrival_id, records = -5, []
        for index, row in enumerate(rows):
            arrival_id += self.choice([1, 2, 400_000])
            received_at = datetime(2025, 1, 1) + timedelta(days=41) * index / len(rows)
            record = (
                *(self.maybe(value, 0.96) for value in row),
                arrival_id,
                received_at,
            )
            records += [record] * self.choice([1, 1, 1, 3])
        return self.sample(records, len(records))


def generate_edge_case_tables(seed: int = 7) -> dict[tables.Table, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = _RandomDataGenerator(seed)
    subscription_ids = [f"sub_{name}" for name in [*USER_IDS, *range(70)]]
    unused_subscription = (
        "sub_never_used",
        USER_IDS[-2],
        "big_m",
        date(2024, 12, 1),
        None,
        "active",
        None,
    )
    scores = [None, -1, 0, 5, 6, 7, 9, 10, 40, 250, 2**31 - 1, -(2**31)]
    invoice_ids = [
        *(f"i{n}" for n in range(500)),
        *(f"inv_{sub_id}_202412" for sub_id in subscription_ids[::2]),
    ]

    def make_ids(prefix, lower, upper):
        return [f"{prefix}{number}" for number in range(upper, lower, -1)]

    return {
        tables.USERS: [
            (user, rng.choice(DAYS), *(rng.choice(LABELS) for _ in range(3)))
            for user in USER_IDS
        ],
        tables.PLANS: [
            (plan, plan.title(), Decimal(price), "monthly")
            for plan, price in PRICES.items()
        ],
        tables.USER_ATTRIBUTES: [
            (
                user,
                rng.choice(scores),
                rng.maybe(Decimal("12.34")),
                rng.choice(scores),
                None,
            )
            for user in [*USER_IDS[:-8], "unknown"]
        ],
        tables.SUBSCRIPTIONS: [
            *map(rng.subscription, subscription_ids),
            unused_subscription,
        ],
        tables.NPS: [
            (f"n{n}", rng.skewed(USER_IDS), rng.choice(DAYS[-6:]), rng.choice(scores))
            for n in range(70)
        ],
        tables.EVENTS: [rng.event(f"e{number}", DAYS) for number in range(3000)],
        tables.INVOICES: [
            rng.invoice(invoice_id, DAYS, subscription_ids)
            for invoice_id in invoice_ids
        ],
        tables.TICKETS: [rng.ticket(f"t{number}", DAYS) for number in range(150)],
        tables.CUSTOMER_FEED: [
            rng.feed_row(customer_id)
            for customer_id in [
                *USER_IDS[:-4],
                *make_ids("c", 0, 60),
                None,
                *["c1"] * 30,
            ]
        ],
        tables.EVENT_ACTIVITY.incoming: rng.deliveries(
            [
                rng.event(rng.skewed(make_ids("e", 2950, 3400)), DELIVERY_DAYS)
                for _ in range(700)
            ]
        ),
        tables.INVOICE_ACTIVITY.incoming: rng.deliveries(
            [
                rng.invoice(
                    rng.skewed(make_ids("i", 460, 600)), DELIVERY_DAYS, subscription_ids
                )
                for _ in range(400)
            ]
        ),
        tables.TICKET_ACTIVITY.incoming: rng.deliveries(
            [
                rng.ticket(rng.skewed(make_ids("t", 130, 220)), DELIVERY_DAYS)
                for _ in range(300)
            ]
        ),
    }
