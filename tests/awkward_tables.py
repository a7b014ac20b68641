"""Small synthetic wholesale tables that cover edge cases for the tests.

They include infinities, negative IDs, many ties, an all-null column, data skewed toward one
series, dates around the end of a 53-week year, and malformed CSV lines.
"""

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LAST_DAY = date(2026, 12, 27)
NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "text": pa.string(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
    "money": pa.decimal128(12, 2),
}

# Each spec is (ID, length in days, days from its end to LAST_DAY, function of day index or None for noisy, dirty data).
SERIES_SPECS = (
    ("flour_0000000", 480, 0, None),
    ('o\'brien, "raw"', 130, 3, None),
    ("抹茶", 90, 300, None),
    ("FLOUR_0000000", 50, 0, None),
    ("", 23, 1, None),
    ("constant", 120, 0, lambda day: 7.1),
    ("line", 110, 0, lambda day: 0.5 * day - 10),
    ("cycle", 105, 2, lambda day: float(day % 7)),
    ("step", 70, 0, lambda day: 3.0 if day < 30 else 9.0),
    ("zeros", 60, 0, lambda day: 0.0),
    ("one day", 1, 0, lambda day: 4.0),
    ("three days", 3, 4, lambda day: -2.0 * day),
    ("no values", 9, 0, lambda day: None),
)
SERIES_IDS = [series[0] for series in SERIES_SPECS]

CSV_LINES = (
    "a,2024-02-29,1.5",
    "a,2024-02-29,1.5",
    "a,2023-02-29,1",
    '"b, ""raw""","2024-01-05","-3"',
    '" padded ", 2024-01-06 , 007.50 ',
    ' "outside",2024-01-06,1',
    'stray"quote,2024-01-06,1',
    '"open,2024-01-06,1',
    '"""",2024-01-06,""',
    '"",2024-01-06,1',
    "c,2024-01-07,",
    "c,2024-1-7,1",
    "c,0000-01-07,1",
    "c,2024-01-07,1.",
    "c,2024-01-07,.5",
    "c,2024-01-07,+1",
    "c,2024-01-07,1e3",
    "c,2024-01-07,٣",
    "c,2024-01-07,1,",
    "c,2024-01-07",
    "back\\slash\\,2024-01-08,2",
    "\ttab,2024-01-08,2",
    "d,2024-01-09,1\n",
    "d,2024-01-09,1\re,2024-01-09,2",
    "unique_id,ds,y",
    "",
    "   ",
    "\t",
)


def _make_timestamp(day: date, hour: int = 0) -> datetime:
    return datetime.combine(day, time()) + timedelta(hours=hour)


class _RowGenerator(random.Random):
    def sometimes(self, value, *edge_values, share: float = 0.1):
        return self.choice(edge_values or (None,)) if self.random() < share else value

    def number(self, low: int, high: int) -> float | None:
        return self.sometimes(
            self.randint(4 * low, 4 * high) / 4,
            *NULL_AND_NON_FINITE_VALUES,
            0.0,
            -0.0,
            -3.5,
            50.0 * high,
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def daily_demand(self) -> list:
        rows = []
        for series_id, n_days, end_offset, value_fn in SERIES_SPECS:
            for day_index in range(n_days):
                day = LAST_DAY - timedelta(end_offset + n_days - 1 - day_index)
                if value_fn:
                    rows.append(
                        (
                            series_id,
                            day,
                            value_fn(day_index),
                            2.0,
                            0,
                            _make_timestamp(day, 26),
                        )
                    )
                elif self.random() > 0.08 and not 100 < day_index < 170:
                    for load_index in range(
                        self.choice((1, 1, 2, 12) if n_days > 400 else (1, 1, 2))
                    ):
                        promo = self.sometimes(0, None, 1, 1, 2, share=0.2)
                        y = self.number(10, 20)
                        price = self.number(2, 3)
                        rows.append(
                            (
                                series_id,
                                day,
                                y,
                                price,
                                promo,
                                _make_timestamp(day, 26 + 22 * load_index),
                            )
                        )
        return self.with_copies(rows)

    def future_regressors(self) -> list:
        return self.with_copies(
            [
                (
                    series_id,
                    LAST_DAY + timedelta(days_ahead),
                    self.number(2, 3),
                    self.sometimes(days_ahead % 2),
                    _make_timestamp(LAST_DAY, load_index),
                )
                for series_id in [*SERIES_IDS[:7], "only planned"]
                for days_ahead in range(-3, 25)
                for load_index in range(self.choice((0, 1, 1, 1, 2)))
            ]
        )

    def forecast_log(self) -> list:
        rows = [
            (
                "nowhere",
                LAST_DAY,
                "lost",
                "none",
                "v1",
                LAST_DAY,
                1.0,
                _make_timestamp(LAST_DAY),
            )
        ]
        for series_id in SERIES_IDS[:10]:
            for model, model_type in (
                ("Zeta", "neural"),
                ("alpha", "baseline"),
                ("älter", "boosted"),
            ):
                for run, cutoff in enumerate(
                    LAST_DAY - timedelta(days_back) for days_back in (37, 30, 16, 5)
                ):
                    for step in range(1, 15):
                        for rerun in range(self.choice((1, 1, 1, 2))):
                            key = (
                                series_id,
                                cutoff + timedelta(step),
                                model,
                                self.sometimes(model_type, "a kind"),
                                f"v{9 + run}",
                            )
                            rows.append(
                                (
                                    *key,
                                    cutoff,
                                    self.number(5, 20),
                                    _make_timestamp(cutoff, 3 + rerun),
                                )
                            )
        return self.with_copies(rows)

    def demand_lines(self) -> list:
        order_dates = [
            LAST_DAY - timedelta(days_back) for days_back in (0, 1, 2, 5, 40, 130, 131)
        ]
        return self.with_copies(
            [
                (
                    line_id,
                    self.sometimes(
                        SERIES_IDS[0], None, "unlisted ", *SERIES_IDS, share=0.5
                    ),
                    self.sometimes(self.randint(-3, 20)),
                    self.sometimes(
                        _make_timestamp(self.choice(order_dates), self.randint(0, 23))
                    ),
                    self.number(-1, 4),
                    self.sometimes(Decimal(self.randint(0, 900)) / 100),
                    self.choice(("web", "Web", "", None)),
                    self.sometimes(None, "", " ", "long " * 500),
                    _make_timestamp(LAST_DAY),
                )
                for line_id in range(-20, 500)
            ]
        )

    def demand_uploads(self) -> list:
        return [
            *[
                (1, line_no, line)
                for line_no, line in enumerate(
                    ["looks valid,2024-01-01,1", *CSV_LINES], start=1
                )
            ],
            *[
                (-2, line_no, line)
                for line_no, line in enumerate(["", *CSV_LINES[:4]], start=1)
            ],
            (3, 1, "only a header"),
            (2**40, 7, "no header,2024-01-01,5"),
        ]

    def account_features(self) -> list:
        def make_account(account_id: int) -> tuple:
            churned = self.choice((0, 0, 0, 0, 1, None, 2))
            int_features = [
                self.sometimes(self.randint(0, 30) + 10 * (churned == 1))
                for _ in range(3)
            ]
            return (
                account_id,
                *int_features[:2],
                self.number(5, 90),
                int_features[2],
                self.number(0, 1) if churned is None else math.nan,
                self.sometimes(Decimal(int(self.lognormvariate(8, 1.5)) - 2000) / 100),
                None,
                self.sometimes(0.1),
                self.choice(
                    (
                        "bakery",
                        "Bakery",
                        "bakery ",
                        "",
                        "𝒳",
                        "ｚ",
                        None,
                        "hotel" if churned else "inn",
                    )
                ),
                "unseen" if churned is None else self.choice(("net10", "net30")),
                "unlabelled only" if churned is None else None,
                churned,
                (
                    self.choice(("basic", "basic", "plus", "", None))
                    if account_id
                    else "lonely"
                ),
            )

        return [make_account(account_id) for account_id in range(-15, 200)]

    def account_scores(self) -> list:
        rows = [(0, "one row", 0.5, "basic", _make_timestamp(LAST_DAY))]
        for account_id in range(-15, 220):
            for model in ("ties", "Fine"):
                for hour in range(self.choice((0, 1, 1, 2))):
                    score = (
                        self.choice((0.0, -0.0, 0.5, 1.0))
                        if model == "ties"
                        else self.random()
                    )
                    tier = self.choice(("basic", "plus", "gold", "", None))
                    rows.append(
                        (
                            account_id,
                            model,
                            self.sometimes(score, *NULL_AND_NON_FINITE_VALUES),
                            tier,
                            _make_timestamp(LAST_DAY, hour),
                        )
                    )
        return self.with_copies(rows)

    def deliveries(self) -> list:
        def make_delivery(delivery_id: int) -> tuple:
            distance = self.randint(0, 200) / 4
            cost = self.sometimes(
                2 * distance + self.randint(0, 80) / 4,
                *NULL_AND_NON_FINITE_VALUES,
                0.0,
                -9.0,
                700.0,
                share=0.25,
            )
            return (
                delivery_id,
                self.sometimes(distance, *NULL_AND_NON_FINITE_VALUES, 0.0),
                self.number(1, 400),
                self.choice(NULL_AND_NON_FINITE_VALUES),
                self.sometimes(self.randint(0, 5)),
                self.number(-10, 10),
                self.sometimes(0.1),
                (
                    "drone"
                    if cost is None
                    else self.choice(("van", "Van", "van ", "", None))
                ),
                "unlabelled only" if cost is None else None,
                self.sometimes(
                    "hot", None, "𝒳", "ｚ", f"route {delivery_id % 40}", share=0.6
                ),
                cost,
            )

        return [make_delivery(delivery_id) for delivery_id in range(-17, 250)]

    def cost_quotes(self) -> list:
        rows = [
            (delivery_id, "flat", 5.0, _make_timestamp(LAST_DAY))
            for delivery_id in range(8)
        ]
        for delivery_id in range(-17, 270):
            for hour in range(self.choice((0, 1, 1, 2))):
                rows.append(
                    (
                        delivery_id,
                        "varied",
                        self.number(0, 100),
                        _make_timestamp(LAST_DAY, hour),
                    )
                )
        return self.with_copies(rows)

    def lineitem(self) -> list:
        days_by_flag = {"A": 60, "a": 21, "short": 10, None: 60}
        return [
            (
                1,
                self.number(0, 5),
                flag,
                self.sometimes(
                    _make_timestamp(LAST_DAY - timedelta(self.randrange(n_days)), 13)
                ),
            )
            for flag, n_days in days_by_flag.items()
            for _ in range(70)
        ]

    def special_events(self) -> list:
        def make_event(event_id: int) -> tuple:
            start = LAST_DAY - timedelta(self.randrange(400))
            end = self.sometimes(
                start + timedelta(self.randint(-3, 25)), None, share=0.2
            )
            series_id = self.choice((None, *SERIES_IDS[:2]))
            event_kind = self.choice(("outage", "Closure", ""))
            return event_id, series_id, event_kind, start, end, None

        return [
            *map(make_event, range(60)),
            (60, SERIES_IDS[0], "campaign", date(2026, 12, 1), date.max, "open end"),
        ]

    def series_catalog(self) -> list:
        regions = [
            ("XA", "north"),
            ("XB", "north"),
            ("XA", None),
            (None, "north"),
            ("xa", "north"),
            ("XA", "other"),
        ]
        catalog_ids = [*SERIES_IDS[:3], *SERIES_IDS[4:10], "never sold"]
        return [
            (series_id, *regions[index % len(regions)], None, None)
            for index, series_id in enumerate(catalog_ids)
        ]

    def holiday_rules(self) -> list:
        rules = [
            ("XA", None, "New Year", 1, 1, None),
            ("XA", None, "New Year", 1, 1, None),
            ("XA", "north", "Älteste", 1, 1, None),
            ("XA", "north", "Leap", 2, 29, None),
            ("XA", None, "Offset wins", 6, 1, -2),
            ("XA", None, "Into next year", None, None, 270),
            ("XA", None, "First of December", 12, 1, None),
            ("XB", None, "Year's end", 12, 31, None),
            ("XB", "north", "End of November", 11, 30, None),
            ("XB", None, "Impossible", 13, 40, None),
            ("XB", None, "Negative", -1, 5, None),
            ("XB", None, "No day", 5, None, None),
        ]
        return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]


TABLE_SCHEMAS = {
    "daily_demand": "unique_id text, ds date, y double, price double, promo int, loaded_at time",
    "future_regressors": "unique_id text, ds date, price double, promo int, loaded_at time",
    "forecast_log": "unique_id text, ds date, model_name text, model_type text, model_version text, cutoff date, "
    "yhat double, created_at time",
    "demand_lines": "line_id long, unique_id text, account_id long, ordered_at time, quantity double, "
    "unit_price money, channel text, remark text, received_at time",
    "demand_uploads": "file_id long, line_no int, raw_line text",
    "account_features": "account_id long, tenure_months int, orders_90d int, avg_basket double, idle_days int, "
    "complaint_rate double, balance money, contact_hour int, vat_rate double, segment text, payment_terms text, "
    "sales_area text, churned int, next_tier text",
    "account_scores": "account_id long, model_name text, churn_score double, predicted_tier text, scored_at time",
    "deliveries": "delivery_id long, distance_km double, weight_kg double, volume_m3 double, stop_count int, "
    "outside_temp double, toll_rate double, vehicle text, depot text, route_code text, trip_cost double",
    "cost_quotes": "delivery_id long, model_name text, predicted_cost double, quoted_at time",
    "lineitem": "l_orderkey long, l_quantity double, l_returnflag text, l_shipdate time",
    "special_events": "event_id long, unique_id text, event_kind text, start_date date, end_date date, remark text",
    "series_catalog": "unique_id text, country text, province text, category text, description text",
    "holiday_rules": "rule_id long, country text, province text, holiday_name text, month_no int, day_no int, "
    "easter_offset int",
}


def write_edge_case_tables(
    folder: Path, seed: int = 7, max_rows: int | None = None
) -> None:
    generator = _RowGenerator(seed)
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, ARROW_TYPES[type_name])
            for column, type_name in map(str.split, columns.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in getattr(generator, name)()[:max_rows]
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
