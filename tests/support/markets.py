"""Small market datasets for tests. All names, IDs and corrupted payloads are synthetic."""

import json
import math
import random
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketflow import topics

START = datetime(2024, 3, 4, tzinfo=UTC)

_RECORD = [("seq", pa.int64()), ("ts", pa.timestamp("us", "UTC"))]
_TOPIC = ("topic", pa.string())
_SYMBOL = ("symbol", pa.string())
_CONTENT = [("record_key", pa.string()), ("payload", pa.binary())]
_HEADER = pa.struct([("header_key", pa.string()), ("header_value", pa.binary())])
_HEADERS = ("headers", pa.list_(_HEADER))
_FIELDS = {
    "instruments": [
        _SYMBOL,
        ("code", pa.string()),
        ("ordinal", pa.int64()),
        ("company", pa.string()),
        ("base_price", pa.float64()),
        ("base_shares", pa.int32()),
    ],
    "index_defs": [
        ("index_name", pa.string()),
        ("constituents", pa.list_(pa.string())),
        ("weights", pa.list_(pa.int32())),
        ("base_level", pa.float64()),
    ],
    "trades": [*_RECORD, _SYMBOL, ("volume", pa.int32()), ("price", pa.float64())],
    "share_updates": [*_RECORD, _SYMBOL, ("shares", pa.int32())],
    "trade_log": [*_RECORD, *_CONTENT, _HEADERS],
    "shares_log": [*_RECORD, *_CONTENT],
    "metric_log": [*_RECORD, _TOPIC, *_CONTENT],
    "reply_log": [*_RECORD, _TOPIC, *_CONTENT, _HEADERS],
}

# ELM's code is another instrument's ticker, two codes look like non-string JSON literals, and two
# companies map to the same destination.
INSTRUMENTS = [
    ("ASH", "ASH", 30, "Ash & Sons, Inc.", 100.0, 1000),
    ("BAY", "BAY", 10, "Bay Mills", 50.0, 1000),
    (".CED.B", "CED", 20, "Cèdre 🌲", 20.0, 1000),
    ("DOG", "41", -5, "Bay/Mills", 400.0, 1000),
    ("ELM", "DOG", 1 << 40, "..", 8.0, 1000),
    ("FIR", "true", 40, "007", 0.5, 1000),
    ("IDLE", "IDLE", 50, "Never Traded", 10.0, 1000),
]
INDEX_DEFS = [
    ("leaders-12", ["ASH", "BAY", ".CED.B"], [50, 10, 25], 1000.0),
    (
        "wide",
        ["FIR", "IDLE", "ASH", "DOG", "ELM", "BAY"],
        [900, 1, 70, 2, 30, 4],
        100.0,
    ),
    ("søle", ["DOG"], [3], 2500.0),
    ("dormant", ["IDLE"], [1], 1000.0),
]
DIMENSIONS = {"instruments": INSTRUMENTS, "index_defs": INDEX_DEFS}
CODES = {symbol: code for symbol, code, *_ in INSTRUMENTS}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``, rounded to the millisecond."""
    return START + timedelta(milliseconds=round(seconds * 1000))


def trade_payload(code: str, volume: int, price: float) -> bytes:
    fields = {"symbol": code, "volume": volume, "price": price}
    return json.dumps(fields, separators=(",", ":")).encode()


def request_headers(correlation_id: str, reply_topic: str = "desk") -> list[tuple]:
    return [
        (topics.CORRELATION_HEADER, correlation_id.encode()),
        (topics.REPLY_TOPIC_HEADER, reply_topic.encode()),
    ]


def write_tables(folder: Path | str, tables: dict[str, list[tuple]]) -> str:
    """Append one Parquet file to each given table, and create any other missing table as empty."""
    for name, fields in _FIELDS.items():
        table_dir = Path(folder, f"{name}.parquet")
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(fields)
            rows = [
                dict(zip(schema.names, row, strict=True))
                for row in tables.get(name, [])
            ]
            path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            # Write atomically so a running stream never reads a partial file.
            temp_path = path.with_name(f"_{path.name}")
            pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
            temp_path.rename(path)
    return str(folder)


def deliveries(
    tables: dict[str, list[tuple]], num_batches: int, in_order: bool
) -> list[dict]:
    """Split the feeds and logs into successive batches, either in arrival order or shuffled."""
    batches = [{} for _ in range(num_batches)]
    for name in sorted(tables.keys() - DIMENSIONS.keys()):
        rows = list(tables[name])
        if not in_order:
            random.Random(name).shuffle(rows)
        batch_size = math.ceil(len(rows) / num_batches)
        for i, batch in enumerate(batches):
            batch[name] = rows[i * batch_size : (i + 1) * batch_size]
    return batches


def make_edge_case_market(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables in arrival order, with edge cases far more frequent than in real data."""
    generator = _MarketGenerator(seed)
    trade_log = generator.trade_log()
    return {
        **DIMENSIONS,
        "trades": generator.trades(),
        "share_updates": generator.share_updates(),
        "trade_log": generator.redeliver(trade_log),
        "shares_log": generator.redeliver(generator.shares_log()),
        "metric_log": generator.redeliver(generator.metric_log()),
        "reply_log": generator.redeliver(generator.reply_log(trade_log)),
    }


class _MarketGenerator(random.Random):
    SPAN_SECONDS = 3 * 86400

    def sometimes(self, default, *edge_cases, rate=0.15):
        return self.choice(edge_cases) if self.random() < rate else default

    def timeline(self, count: int) -> list[tuple]:
        """Generate ``(seq, ts)`` pairs with large seq gaps and tied, boundary and late times."""
        events, seq, clock = [], -40, 0.0
        for i in range(count):
            seq += self.sometimes(1, 7, 1000, 1 << 45, rate=0.1)
            burst_start = self.SPAN_SECONDS * i // count // 1800 * 1800 - 30
            clock = max(
                clock + self.choice([0, 0, 0.001, 1, 5, 10, 60, 60.001, 300]),
                burst_start,
            )
            lateness = self.sometimes(0, 0.001, 10, 61, 3600, 90000, -20, rate=0.1)
            events.append((seq, timestamp_at(clock - lateness)))
        return events

    def redeliver(self, rows: list[tuple]) -> list[tuple]:
        delivered = []
        for row in rows:
            delivered.append(row)
            if self.random() < 0.15:
                delivered.append(self.choice(delivered))
        return delivered

    def listed(self) -> tuple:
        return self.choices(INSTRUMENTS, [40, 20, 15, 15, 8, 2, 0])[0]

    def symbol(self, default: str | None = None) -> str | None:
        return self.sometimes(
            default or self.listed()[0], None, "", "ash", "ASH ", "CED", rate=0.06
        )

    def trade(self) -> tuple:
        symbol, _, _, _, base_price, _ = self.listed()
        price = (
            base_price
            if symbol == "ELM"
            else round(base_price * self.uniform(0.85, 1.15), 1)
        )
        edge_prices = (
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -price,
            10 * price,
            1.25e7,
            1e-4,
        )
        volume = self.sometimes(self.randint(1, 900), None, 0, -3, 2**31 - 1, rate=0.06)
        return (
            self.symbol(symbol),
            volume,
            self.sometimes(price, *edge_prices, rate=0.06),
        )

    def shares(self) -> int | None:
        return self.choice([1000, 1000, 1000, 2500, 2500, None, None, 0, -7, 2**31 - 1])

    def trades(self) -> list[tuple]:
        rows = []
        for seq, ts in self.timeline(1500):
            resend = rows and self.random() < 0.02
            rows.append(
                (seq, *self.choice(rows)[1:]) if resend else (seq, ts, *self.trade())
            )
        return rows

    def share_updates(self) -> list[tuple]:
        return [(*event, self.symbol(), self.shares()) for event in self.timeline(250)]

    def trade_log(self) -> list[tuple]:
        rows = []
        for seq, ts in self.timeline(600):
            symbol, volume, price = self.trade()
            encoded = trade_payload(CODES.get(symbol, symbol), volume, price)
            variants = [
                None,
                b"",
                encoded[:-4],
                b"\xff" + encoded,
                encoded + b" and more",
            ]
            variants += [encoded.replace(b",", b", "), encoded.replace(b'"41"', b"41")]
            variants += [
                encoded[:-1] + b',"price":"NaN"}',
                encoded[:-1] + b',"side":"buy"}',
            ]
            payload = self.sometimes(encoded, *variants)
            rows.append((seq, ts, self.symbol(), payload, self.headers(seq)))
        return rows

    def headers(self, seq: int) -> list[tuple] | None:
        topic = self.sometimes("desk", "", "nacht/büro=1", "x" * 300, "12")
        headers = request_headers(
            self.sometimes(f"id-{seq}", "storm", "storm", "", rate=0.5), topic
        )
        null_id = (topics.CORRELATION_HEADER, None)
        variants = [
            None,
            [],
            headers[:1],
            headers[1:],
            [null_id, *headers],
            [(None, b"x"), *headers, null_id],
        ]
        return self.sometimes(headers, *variants, rate=0.3)

    def reply_log(self, trade_log: list[tuple]) -> list[tuple]:
        rows, seq_by_topic = [], {}
        for _, ts, key, _, headers in trade_log:
            reply_topic = (
                dict(headers or []).get(topics.REPLY_TOPIC_HEADER, b"desk").decode()
            )
            for _ in range(self.choice([0, 1, 1, 2])):
                topic = self.sometimes(reply_topic, "elsewhere", rate=0.05)
                seq = seq_by_topic[topic] = seq_by_topic.get(topic, 0) + 1
                delay = timedelta(
                    milliseconds=self.choice([-1, 0, 1, 250, 5000, 60000, 60001])
                )
                payload = self.sometimes(f"receipt №{seq}".encode(), None)
                rows.append((seq, ts + delay, topic, key, payload, headers))
        return rows

    def shares_log(self) -> list[tuple]:
        rows = []
        for event in self.timeline(200):
            shares = self.shares()
            payload = None if shares is None else struct.pack(">i", shares)
            rows.append(
                (
                    *event,
                    self.symbol(),
                    self.sometimes(payload, b"", b"\0" * 8, rate=0.1),
                )
            )
        return rows

    def metric_log(self) -> list[tuple]:
        edge_values = (
            math.nan,
            math.inf,
            -math.inf,
            1.005,
            -0.001,
            0.125,
            0.0,
            1e15 + 0.5,
            2e23,
        )
        rows = []
        for topic in (
            *topics.BOARD_COLUMNS,
            topics.TOTAL_WORTH,
            topics.INDEXES,
            "stray topic",
        ):
            for event in self.timeline(60):
                value = self.sometimes(
                    round(self.uniform(-5, 500), 3), *edge_values, rate=0.3
                )
                payload = self.sometimes(
                    struct.pack(">d", value), None, None, b"", b"\0" * 4
                )
                rows.append((*event, topic, self.symbol(), payload))
        return sorted(rows, key=lambda row: row[0])
