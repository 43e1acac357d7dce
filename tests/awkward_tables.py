"""Small synthetic input tables with many ties, boundary values and deliberately invalid records.

Low-cardinality prices and times make ties common, and timestamps fall on every window boundary.
The data is skewed toward one hot route, search, batch and id. The route graph includes a long
chain and routes with colliding ids.
"""

import itertools
import json
import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.queries.inputs import INPUT_SCHEMAS
from tests.support import response, search_key, stored

FIRST_RUN = date(2025, 2, 20)
RUN_DATES = [
    FIRST_RUN + timedelta(days=day)
    for day in (0, 1, 2, 3, 4, 5, 7, 8, 16, 17, 23, 29, 30)
]
HORIZONS = [1, 7, 14, 30]
MESH_AIRPORTS = ["HUB", "AAA", "aaa", "Ünï"]
CHAIN_AIRPORTS = ["AAA", "K4", "K1", "K3", "K2", "Ａ", "\U0001f6eb"]
ROUTES = [
    *map("-".join, itertools.product(MESH_AIRPORTS, MESH_AIRPORTS)),
    *map("-".join, itertools.pairwise(CHAIN_AIRPORTS)),
    "AB-C",
    "-X ",
]
AIRLINES = ["Ada", "ada", "Ada ", "", None, "Zéro", "Ａir", "\U0001f6eb Air", 7]
PRICES = [
    40,
    40.0,
    "40.000",
    40.01,
    " 55 ",
    "+55",
    55.5,
    99.99,
    100,
    130,
    130,
    131,
    900,
    0.01,
]
BAD_PRICES = [None, 0, -5, 1.005, "", "1,120", "1e2", True, {}, [40], 10**17]
DURATIONS = [30, 30, 60, 60, 90, "60", " +90 ", 0, -30, None, 2**31 - 1]
BAD_DURATIONS = [60.0, 2**31, "1h", ""]
BAD_TIMES = [None, "10:30", "2025-02-30 10:00", "2025-03-01 24:00", "2025-3-1 10:00", 5]
BAD_JSON = [
    '{"best_flights": [{"price": 5}',
    '{"best_flights": [{"price": 5}]} x',
    "",
    "{'a': 1}",
]
EDGE_CASE_PAYLOADS = [
    "{}",
    "[]",
    "null",
    "7",
    '{"best_flights": null}',
    '{"best_flights": {"0": {}}}',
]


class _RowGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.05 else default

    def leg(self, departure_time):
        def make_airport(timestamp):
            raw_time = self.mostly(f"{timestamp:%Y-%m-%d %H:%M}", *BAD_TIMES)
            return self.mostly(
                {"id": self.choice([*MESH_AIRPORTS, None]), "time": raw_time},
                None,
                "HUB",
            )

        return {
            "departure_airport": make_airport(departure_time),
            "arrival_airport": make_airport(
                departure_time + timedelta(minutes=self.choice([-180, 30, 31, 90]))
            ),
            "duration": self.mostly(self.choice(DURATIONS), *BAD_DURATIONS),
            "airline": self.choice(AIRLINES),
            "flight_number": self.choice(["F1", "F2", "f2", "F3", None]),
            "travel_class": self.choice(["Economy", "Economy", "First", None]),
        }

    def offer(self, departure):
        departure_time = datetime.combine(departure, time()) + timedelta(
            minutes=30 * self.randrange(48)
        )
        legs = [
            self.mostly(
                self.leg(departure_time + timedelta(minutes=90 * leg_index)), None, 3
            )
            for leg_index in range(self.choice([1, 1, 2, 3]))
        ]
        price = self.mostly(self.choice(PRICES), *BAD_PRICES)
        full_offer = {
            "flights": self.mostly(legs, [], None, {}, "x"),
            "price": price,
            "type": "One way",
        }
        return self.mostly(full_offer, {"price": price}, None, 3, "ad", [full_offer])

    def payload(self, departure):
        offer_lists = {
            name: [self.offer(departure) for _ in range(self.randrange(upper_bound))]
            for name, upper_bound in {"best_flights": 9, "other_flights": 3}.items()
        }
        return self.mostly(json.dumps(offer_lists), *EDGE_CASE_PAYLOADS, *BAD_JSON)

    def search(self):
        run_date = self.choice([*RUN_DATES, *[RUN_DATES[-1]] * 12])
        route = self.choice([*ROUTES, "A-BC", "A-BC", "NEW-HUB"])
        if run_date != RUN_DATES[-1]:
            route = self.mostly(route, "ELEVEN LONG-HUB")
        horizon = self.choice(HORIZONS)
        if self.random() < 1 / 3:
            route = "NEW-HUB"
            run_date = RUN_DATES[-1]
            horizon = 7
        return {
            "route": route,
            "run": run_date,
            "departure": run_date + timedelta(days=horizon),
        }

    def response(self, response_id):
        search = self.search()
        error_bodies = [
            '{"error": "no"}',
            '{"error": null}',
            '{"error": {}}',
            '{"a": {"error": 1}}',
        ]
        status, body, error_class = self.choice(
            [
                *[(self.mostly(200, 302, 600), self.payload(search["departure"]), None)]
                * 4,
                (
                    self.choice([200, 400]),
                    self.choice([*error_bodies, *BAD_JSON, None]),
                    None,
                ),
                (self.choice([429, 429, 404, 599, None]), "{}", None),
                (
                    self.choice([None, 429]),
                    None,
                    self.choice(["timeout", "connection", "Timeout"]),
                ),
            ]
        )
        offset_seconds = 600 * self.randrange(-4, 30) + self.choice(
            [0, 0, 1e-6, -1e-6, 30]
        )
        offset_seconds += 86400 * self.mostly(0, -2, 30)
        row = response(response_id, status, body, error_class, offset_seconds, **search)
        return {**row, "elapsed_ms": self.choice([None, 5, 900])}

    def record(self, record_id):
        search = self.search()
        record = stored(self.choice(EDGE_CASE_PAYLOADS), **search)
        batch_id = 50 if self.random() < 1 / 3 else self.randrange(100)
        if batch_id == 50 and len(record["origin"]) > 10:
            batch_id = 51
        elif batch_id != 50 and self.random() < 0.25:
            record |= self.choice(
                [
                    {self.choice(list(record)): None},
                    {
                        "search_id": self.choice(
                            [record["search_id"].upper(), "", "x" * 33]
                        )
                    },
                    {"destination": self.choice(["\U0001f6eb" * 10, " " * 11])},
                    {"raw_payload": self.choice(BAD_JSON)},
                ]
            )
        return {**record, "record_id": record_id, "batch_id": batch_id}

    def line(self, response_id):
        row = self.response(response_id)
        row["fetched_at"] = f"{row['fetched_at']:%Y-%m-%dT%H:%M:%S.%fZ}"
        if self.random() < 0.4:
            row[self.choice(list(row))] = self.choice(
                [None, 1.5, "7", 7, "2025-02-30", [], True]
            )
        text = json.dumps(row, default=str)
        return self.mostly(text, text[:-9], text + "}", "", "  ", "[1]", f" {text} ")


def generate_edge_case_rows(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = _RowGenerator(seed)
    searches = [
        stored(
            rng.payload(run_date + timedelta(days=horizon)),
            route,
            run_date,
            run_date + timedelta(days=horizon),
        )
        for route, run_date, horizon in itertools.product(
            [*ROUTES, "OFF-HUB"], RUN_DATES, [*HORIZONS, 0, -1]
        )
        if rng.random()
        < (0.1 if horizon < 1 else 0.4 if run_date == RUN_DATES[-1] else 0.85)
    ]
    for search in searches:
        midnight = datetime.combine(search["run_date"], time())
        delay = timedelta(hours=rng.choice([0, 8, 8, 8, 24, 20 * 24]))
        search["pulled_at"] = rng.mostly(midnight + delay, None)
    responses = [rng.response(response_id) for response_id in range(500)]
    watched_routes = [*ROUTES * 2, "A-BC", "NEW-HUB", "ELEVEN LONG-HUB"]
    return {
        "routes": [search_key(route) for route in watched_routes],
        "horizons": [{"days_ahead": horizon} for horizon in HORIZONS],
        "daily_runs": [
            {"run_date": run_date} for run_date in [*RUN_DATES[1:], RUN_DATES[3]]
        ],
        "flight_searches": searches,
        "search_responses": [*responses, *responses[::9], *[responses[7]] * 100],
        "load_records": [rng.record(record_id) for record_id in range(400)],
        "landing_lines": [
            {"line_text": rng.line(response_id)} for response_id in range(300)
        ],
    }


def write_tables(output_dir, rows_by_table):
    """Write the input tables to `output_dir` and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
