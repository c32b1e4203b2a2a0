"""A small synthetic test dataset in which nearly every row is an edge case.

Values are sampled from short lists to produce key collisions, ties and boundary timestamps.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

NOW = datetime(2024, 3, 10)

HOT_ASSETS = [
    ("zorvaquvo", "Kelvorat"),
    ("zorvaquvo", "kelvorat"),
    ("zorvaquvo", "Öst"),
]
ASSETS = HOT_ASSETS + [
    ("ZORVA/QUVO", "Kelvorat"),
    ("zorvaquvo ", "Kelvorat"),
    ("007", "1"),
    ("7", "1"),
    ("a", "b"),
    ("a/b", "c"),
    ("a", "b/c"),
    ("Žluť", "Öst"),
    ("X:Y*[1]", "100%"),
    ("_hidden", ".dot"),
    ("..", ".."),
    ("", "Kelvorat"),
    ("null", ""),
    ("flat", "all"),
]
IDLE_ASSETS = [(f"idle{n}", "Kelvorat") for n in range(8)]
MONTHS = [(2023, 3), (2023, 12), (2024, 1), (2024, 2), (2024, 3), (2024, 4)]

# Trading bursts that span a year boundary, a leap day, a DST change, the lookback limit and NOW.
BURST_START_TIMES = [
    datetime(2023, 3, 12, 1, 50),
    datetime(2023, 3, 15, 23, 40),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 1, 31, 23, 20),
    datetime(2024, 2, 29, 23, 45),
    datetime(2024, 3, 9, 23, 30),
    datetime(2024, 3, 10, 23, 50),
]
OUTLIER_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1970, 1, 1),
] + [datetime(2024, 1, day, 12) for day in range(2, 20)]

# Intentionally malformed input strings.
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-01-01",
    "2024-02-30T00:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T00:00:60Z",
    " 2024-01-01T00:00:00Z",
    "2024-01-01T00:00:00Z\n",
    "2024-01-01T00:00:00z",
    "2024-01-01T00:00:00.1234567Z",
    "2024-01-01T00:00:00+0100",
    "2024-01-01T00:00:00+25:00",
    "２０２４-01-01T00:00:00Z",
]
DATES = [
    None,
    None,
    "",
    "2024-1-31",
    "2024-02-01",
    "2023-12-31",
    "2024-02-29",
    "2024-3-9",
]
EXTREME_DATES = ["2011-06-01", "2030-01-01", "0001-1-1"]
EXTREME_DATES += ["0000-01-01", "2023-02-29", "2024-01-01\n", "%s"]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "null",
    "7",
    "[7]",
    "[null]",
    "[[1]]",
    "<html>down</html>",
    '{"error": "quota"}',
    '{"error": null}',
    '{"error": {"code": 7}}',
    '{"Error": "case"}',
    '{"priceData": [{"date": "2024-01-01T00:00:00Z"}]}',
    '[{"error": "inner"}]',
    '[{"priceData": []}, {"priceData": [{"date": "2024-01-01T00:00:00Z"}]}]',
    '[{"priceData": {"date": "2024-01-01T00:00:00Z"}}]',
    '[{"priceData": "[1]"}]',
    '[{"pricedata": [{"date": "2024-01-01T00:00:00Z"}]}]',
    '[{"priceData": [{"date": "soon"}, {}]}]',
    '[{"priceData": [{"date": "2024-01-01T00:00:00Z"}',
    '[{"priceData": [{"date": "2024-01-01T00:00:00Z"}]}] trailing',
    "[{'priceData': [{'date': '2024-01-01T00:00:00Z'}]}]",
]
INVALID_PATHS = [
    "data/notes.txt",
    "data/2024/01/short.parquet",
    "data/x/2024/01/four.parquet",
    "data/x/y/2024/01/upper.PARQUET",
    "data/x/y/2024/13/late.parquet",
    "data/x/y/0024/0123/long.parquet",
    "data/x/y/2024/2/a.parquet",
    "data/x/y/2024/02/b.parquet",
    "data/x/y/2024/latest/c.parquet",
    "data/x/y/20245/01/d.parquet",
    "data/x/y/-2024/01/e.parquet",
    "data/old disk/x/y/2024/02/f.parquet",
    "data/ticker=a%2Fb+c/exchange=%C3%96st/year=2024/month=1/part-0.parquet",
    "data/ticker=a%2Fb+c/exchange=%C3%96st/year=2024/month=%31/part-1.parquet",
    "data/exchange=swapped/ticker=50%/year=2023/month=7/part-0.parquet",
    "data/ticker=50%/exchange=/year=2023/month=7/part-0.parquet",
]
COMMANDS = ["register", "deactivate", "reactivate"] * 4 + ["Register", None]
ERRORS = [None, "", "timeout", "Timeout", "denied; twice\nover", "Überlast"]
CURRENCIES = ["QUVO", "quvo", "A", "B", "C", "D", "E", "F", "Ž", None, 7]

API_FIELD_NAMES = {"volume_notional": "volumeNotional", "trades_done": "tradesDone"}
INT_COLUMNS = {
    "year",
    "month",
    "status_code",
    "fetch_frequency_hours",
    "upload_attempts",
}


def build_object_key(ticker, exchange, year, month):
    return f"{ticker}/{exchange}/{year}/{month:02d}/{ticker}_{exchange}_{year}{month:02d}.parquet"


class EdgeCaseDataGenerator(random.Random):
    """Each public method generates the rows for the table of the same name."""

    def _maybe(self, value, null_probability=0.15):
        return None if self.random() < null_probability else value

    def _asset(self, candidates=ASSETS, nullable=False):
        ticker, exchange = self.choice(
            HOT_ASSETS if self.random() < 0.5 else candidates
        )
        if nullable:
            ticker = self._maybe(ticker, 0.07)
            exchange = self._maybe(exchange, 0.07)
        return {"ticker": ticker, "exchange": exchange}

    def _time(self):
        if self.random() < 0.06:
            return self.choice(OUTLIER_TIMESTAMPS)
        offset_seconds = self.choice([0] * 14 + [30, 59.999999])
        return self.choice(BURST_START_TIMES) + timedelta(
            minutes=self.randrange(70), seconds=offset_seconds
        )

    def _recently(self):
        hours = self.choice([-1, 0, 1, 6, 23, 24, 24, 25, 48, 72, 600, 601, 900])
        return NOW - timedelta(hours=hours, microseconds=self.choice([0, 0, 1, -1]))

    def _time_text(self):
        if self.random() < 0.1:
            return self.choice(MALFORMED_TIMESTAMPS)
        utc_offsets = [
            (0, "Z"),
            (0, ""),
            (330, "+05:30"),
            (-300, "-05:00"),
            (-30, "-00:30"),
        ]
        offset_minutes, suffix = self.choice(utc_offsets)
        return (self._time() + timedelta(minutes=offset_minutes)).isoformat(
            self.choice("T ")
        ) + suffix

    def _measures(self, asset=None):
        prices = (
            [10.0]
            if asset and asset["ticker"] == "flat"
            else [9.5, 10.0, 10.25, 11.0] * 6
        )
        edge_case_prices = [None, 0.0, -1.0] + [100.0, 1.0] * (len(prices) > 1)
        return {
            **{
                name: self.choice(prices + edge_case_prices)
                for name in ("open", "high", "low", "close")
            },
            "volume": self.choice([1.5, 2.0, 40.0, 0.0, -3.0, None]),
            "volume_notional": self.choice([15.0, 400.0, 400.0, None]),
            "trades_done": self.choice([1, 12, 12, 0, None]),
        }

    def _landed(self, rows):
        """Duplicate some rows and shuffle to simulate at-least-once, out-of-order delivery."""
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def incoming_bars(self):
        common_measures = [self._measures() for _ in range(3)]
        rows = []
        for batch_seq in range(150):
            delivery = {"batch_seq": batch_seq * 7, **self._asset()}
            delivery["received_at"] = self._recently()
            for pos in range(self.randrange(1, 30)):
                date_text = self.choice([self._time_text()] * 6 + [None, ""])
                time_fields = {
                    "date_text": date_text,
                    "timestamp_text": self._maybe(self._time_text(), 0.4),
                }
                measures = self.choice([*common_measures, self._measures()])
                extra_fields = {"open_interest": self._maybe(5.0, 0.8)}
                rows.append(
                    {**delivery, "pos": pos, **time_fields, **measures, **extra_fields}
                )
        return self._landed(rows)

    def archive_bars(self):
        rows = []
        for row_id in self.sample(range(100_000), 2500):
            asset, ts = self._asset(), self._time()
            partition_month = (
                self.choice(MONTHS) if self.random() < 0.02 else (ts.year, ts.month)
            )
            path = "data/" + build_object_key(*asset.values(), *partition_month)
            row = {
                "row_id": row_id,
                "file_path": path,
                **asset,
                "ts": self._maybe(ts, 0.02),
            }
            rows.append(
                {**row, **self._measures(asset), "note": self._maybe("by hand", 0.9)}
            )
        self._archived = rows
        return rows

    def fetch_requests(self):
        def sample_date():
            return self.choice(EXTREME_DATES if self.random() < 0.15 else DATES)

        return [
            {
                "request_id": request_id,
                **self._asset(ASSETS + IDLE_ASSETS, nullable=True),
                "start_date": sample_date(),
                "end_date": sample_date(),
                "specific_date": self._maybe(sample_date(), 0.5),
                "requested_at": NOW,
            }
            for request_id in range(200)
        ]

    def _entry(self):
        if self.random() < 0.03:
            return self.choice([None, 7, "text", []])
        entry = {
            API_FIELD_NAMES.get(name, name): value
            for name, value in self._measures().items()
        }
        entry[self.choice(["date", "date", "timestamp"])] = self._time_text()
        type_mismatches = [
            {"open": "12.5"},
            {"low": True},
            {"high": [1]},
            {"tradesDone": 12.0},
            {},
            {},
        ]
        edge_case_fields = [
            {"Close": 1},
            {"a.b": {"c": None}},
            {"volume": 1e-7},
            {"date": ""},
            {},
            {},
        ]
        return entry | self.choice(type_mismatches) | self.choice(edge_case_fields)

    def api_responses(self):
        rows = []
        for request_id in range(10, 210):
            envelope = {
                "ticker": "ignored",
                "baseCurrency": self.choice(CURRENCIES),
                "quoteCurrency": self.choice(CURRENCIES),
                "priceData": [self._entry() for _ in range(self.randrange(1, 12))],
            }
            valid_body = json.dumps(
                [envelope] + self.choice([[], [3, {}]]), indent=self._maybe(1, 0.8)
            )
            malformed_body = MALFORMED_BODIES[request_id // 3 % len(MALFORMED_BODIES)]
            latency = timedelta(
                seconds=self.choice([-1, 0, 1.9, 300, 300.000001, 3_000_000])
            )
            rows.append(
                {
                    "request_id": request_id,
                    **self._asset(),
                    "fetched_at": NOW + latency,
                    "status_code": self.choice([200] * 12 + [399, 400, None]),
                    "body": valid_body if request_id % 3 else malformed_body,
                }
            )
        return self._landed(rows)

    def trade_ticks(self):
        trades = [
            {
                "trade_id": trade_id,
                **self._asset(ASSETS + IDLE_ASSETS),
                "ts": self._time() + timedelta(seconds=self.choice([0, 0, 29, 30, 45])),
                "price": self.choice([9.5, 10.0, 10.25, 11.0, 0.0, None]),
                "quantity": self.choice([1.0, 2.5, 3.0, 0.0, None]),
            }
            for trade_id in range(1500)
        ]
        return self._landed(trades)

    def monitored_assets(self):
        return [
            {
                "asset_id": asset_id,
                "ticker": ticker,
                "exchange": exchange,
                "is_active": self.choice([True] * 5 + [False, None]),
                "fetch_frequency_hours": self.choice([0, 1, 24, 24, 1000, None]),
                "created_at": self._maybe(self._recently()),
            }
            for asset_id, (ticker, exchange) in enumerate(
                self.sample(ASSETS + IDLE_ASSETS, 22)
            )
        ]

    def asset_config(self):
        return [
            {
                "pos": pos,
                **self._asset(ASSETS + IDLE_ASSETS, nullable=True),
                "start_date": self.choice(DATES + EXTREME_DATES),
            }
            for pos in self.sample(range(-50, 1000), 80)
        ]

    def asset_commands(self):
        unregistered_assets = [(f"new{n}", "Kelvorat") for n in range(10)]
        commands = [
            {
                "command_seq": command_seq,
                **self._asset(
                    ASSETS + IDLE_ASSETS + unregistered_assets, nullable=True
                ),
                "command": self.choice(COMMANDS),
                "issued_at": self._recently(),
            }
            for command_seq in range(-5, 300)
        ]
        return self._landed(commands)

    def collection_progress(self):
        asset_months = [
            (*asset, *month) for asset in ASSETS + IDLE_ASSETS[:2] for month in MONTHS
        ]
        return [
            {
                "progress_id": progress_id,
                **dict(zip(("ticker", "exchange", "year", "month"), asset_month)),
                "last_date_collected": date(2024, 3, 1),
                "is_month_complete": self._maybe(False),
                "records_count": self._maybe(10),
                "file_size_bytes": self._maybe(100),
                "local_path": self.choice(
                    ["data/" + build_object_key(*asset_month)] * 8 + [None, "", "data"]
                ),
                "object_key": self._maybe(build_object_key(*asset_month)),
                "uploaded": self.choice([True, False, False, None]),
                "upload_attempts": self.choice([0, 0, 1, 2, 3, None]),
                "last_upload_attempt": self._maybe(self._recently()),
                "upload_error": self.choice(ERRORS),
                "created_at": self._maybe(self._recently()),
                "updated_at": self._maybe(self._recently()),
            }
            for progress_id, asset_month in enumerate(self.sample(asset_months, 95))
        ]

    def upload_log(self):
        attempts = [
            {
                "attempt_seq": attempt_seq,
                **self._asset(),
                **dict(zip(("year", "month"), self.choice(MONTHS))),
                "attempted_at": self._recently(),
                "success": self.random() < 0.35,
                "error_message": self.choice(ERRORS),
            }
            for attempt_seq in range(400)
        ]
        return self._landed(attempts)

    def collection_runs(self):
        rows = []
        for run_id in self.sample(range(5000), 300):
            start_date = date(2023, 12, 1) + timedelta(days=self.randrange(90))
            rows.append(
                {
                    "run_id": run_id,
                    **self._asset(ASSETS[:-3] + IDLE_ASSETS[:3]),
                    "start_date": start_date,
                    "end_date": start_date
                    + timedelta(days=self.choice([-1, 0, 1, 2, 9])),
                    "status": self.choice(
                        ["completed", "failed"] * 3 + ["running", None]
                    ),
                    "records_fetched": self._maybe(self.randrange(50)),
                    "error_message": self.choice(ERRORS),
                    "started_at": self._maybe(self._recently()),
                    "completed_at": self._maybe(
                        self._recently() - timedelta(hours=24), 0.5
                    ),
                    "created_at": self._maybe(self._recently()),
                }
            )
        return rows

    def file_listing(self):
        object_keys = [
            build_object_key(*asset, *month) for asset in ASSETS for month in MONTHS
        ]
        local_paths = [
            "data/" + key for key in self.sample(object_keys, 70)
        ] + INVALID_PATHS
        return [
            {
                "path": path,
                "store": store,
                "size_bytes": self.choice([0, 100, 100, 100]),
                "modified_at": NOW - timedelta(hours=self.randrange(2)),
            }
            for store, paths in (
                ("local", local_paths),
                ("replica", self.sample(object_keys, 70)),
            )
            for path in paths
        ]

    def replica_bars(self):
        def to_replica_row(row):
            year_month = row["file_path"].removesuffix(".parquet").rpartition("_")[2]
            corruptions = [{"close": None}, {"note": ""}, {"ts": self._time()}]
            overrides = self.choice([{}] * 200 + corruptions)
            replica_row = (
                row
                | overrides
                | {"year": int(year_month[:-2]), "month": int(year_month[-2:])}
            )
            return {
                name: value
                for name, value in replica_row.items()
                if name != "file_path"
            }

        replica_rows = [
            to_replica_row(row) for row in self._archived if self.random() < 0.99
        ]
        replica_only_rows = [
            row | {"row_id": -row["row_id"] - 1, "month": 4}
            for row in replica_rows[:150]
        ]
        return [row for row in replica_rows if row["month"] != 12] + replica_only_rows

    def dense_bars(self):
        february_minutes = [
            datetime(2024, 2, 1) + timedelta(minutes=n) for n in range(29 * 1440)
        ]
        asset_timestamps = [
            (ASSETS[-1], february_minutes),
            (ASSETS[0], february_minutes),
            (IDLE_ASSETS[0], february_minutes[1:]),
        ]
        bars = [
            (asset, ts) for asset, timestamps in asset_timestamps for ts in timestamps
        ]
        return [
            {"row_id": n, "ticker": asset[0], "exchange": asset[1], "ts": ts}
            for n, (asset, ts) in enumerate(bars)
        ]


def write(output_dir, seed=1):
    """Write each table to ``output_dir`` as ``<name>.parquet``."""
    generator = EdgeCaseDataGenerator(seed)
    for name in (
        name for name in vars(EdgeCaseDataGenerator) if not name.startswith("_")
    ):
        table = pa.Table.from_pylist(getattr(generator, name)())
        fields = [
            f.with_type(pa.int32()) if f.name in INT_COLUMNS else f
            for f in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), f"{output_dir}/{name}.parquet")
