"""Generate a small edge-case dataset.

Ticks cluster around midnight and other time bucket boundaries and are heavily skewed: a third belong to one
symbol and hundreds share one timestamp. The data also has fractional seconds, extra exchanges, ties, duplicates
and nulls. Rows are shuffled across several files. All names and payloads, including corrupt ones, are synthetic.
"""

import json
import math
import random
from decimal import Decimal
from pathlib import Path

from tests.support import at, write_table

CURRENCIES = {
    "binance": "USDT",
    "upbit": "KRW",
    "bithumb": "KRW",
    "wonex": "KRW",
    "tethex": "USDT",
    "eurex": "EUR",
}
SYMBOL_WEIGHTS = {
    "HOT": 33,
    "AAA": 20,
    "BBB": 15,
    "CCC": 12,
    "FLAT": 8,
    "𝔸": 3,
    "ｚ": 3,
    "": 2,
    'a,"b" ': 2,
    "X" * 21: 2,
}
ACTIVE_PERIODS = (
    (-900, 900),
    (3_500, 3_700),
    (2 * 86_400 - 40, 2 * 86_400 + 40),
    (7 * 86_400 - 5, 7 * 86_400 + 70),
)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    records = _records(rng, ticks[::4])
    tables = {
        "ticks": ticks,
        "feed_frames": _generate_frames(rng, ticks[::2]),
        "topic_records": records,
        "put_refusals": _generate_refusals(rng, records),
        "capture_lines": _generate_capture_lines(rng, ticks[:1_500]),
        "listing_snapshots": _generate_listings(rng),
        "rate_responses": _responses(rng),
        "exchange_rates": _generate_rates(rng),
        "stored_opportunities": _generate_opportunities(rng),
        "stored_daily_stats": _generate_stored_daily_stats(),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        for part in range(3):
            write_table(folder, name, shuffled[part::3])


def _random_second(rng: random.Random) -> int:
    return rng.randint(*rng.choices(ACTIVE_PERIODS, weights=(8, 1, 1, 1))[0])


def _random_symbol(rng: random.Random) -> str:
    return rng.choices(list(SYMBOL_WEIGHTS), weights=SYMBOL_WEIGHTS.values())[0]


def _maybe_replace(rng: random.Random, value, *replacements, chance: float = 0.03):
    return rng.choice(replacements) if rng.random() < chance else value


def _generate_ticks(rng: random.Random) -> list[tuple]:
    events = [
        (
            _random_second(rng)
            + _maybe_replace(rng, 0, 0.25, 0.5, 0.999999, chance=0.2),
            _random_symbol(rng),
        )
        for _ in range(5_000)
    ]
    events += [(0, "HOT")] * 300
    events.sort(
        key=lambda event: event[0] + _maybe_replace(rng, 0, 2, 10, 11, 70, 700, 90_000)
    )
    ticks, seq = [], -(2**40)
    for second, symbol in events:
        seq += rng.choice((1, 1, 7, 2**30))
        exchange = rng.choices(list(CURRENCIES), weights=(40, 30, 20, 4, 4, 2))[0]
        drift = (
            0
            if symbol == "FLAT"
            else round(6 * math.sin(second / 25) + rng.gauss(0, 1.5))
        )
        price = (100 + drift / 2) * (1370 if CURRENCIES[exchange] == "KRW" else 1)
        price = _maybe_replace(
            rng, price, None, math.nan, math.inf, 0.0, -price, price * 3, price * 1e3
        )
        currency = (
            _maybe_replace(rng, CURRENCIES[exchange], None, "KRW", "USDT")
            if len(ticks) > 300
            else CURRENCIES[exchange]
        )
        ticks.append(
            (
                seq,
                exchange,
                _maybe_replace(rng, symbol, None),
                price,
                currency,
                at(_maybe_replace(rng, second, None)),
            )
        )
    return ticks


def _encode_and_maybe_corrupt(rng: random.Random, message: dict) -> bytes | None:
    if rng.random() < 0.05:
        del message[rng.choice(list(message))]
    if rng.random() < 0.03:
        message[rng.choice(list(message))] = rng.choice(
            (None, 7, "n/a", [1], {"id": 1})
        )
    body = json.dumps(message, ensure_ascii=rng.random() < 0.5).encode()
    return _maybe_replace(
        rng,
        body,
        None,
        b"",
        body[:-3],
        body + b" x",
        b"[" + body + b"]",
        body[:-1] + b"\xff}",
        b"null",
    )


def _json_price(rng: random.Random, price: float | None):
    return (
        price
        if price is None or (math.isfinite(price) and rng.random() < 0.5)
        else str(price)
    )


def _generate_frames(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    frames = []
    for seq, exchange, symbol, price, _, timestamp in ticks:
        received_at = timestamp or at(1)
        event_time_ms = int(received_at.timestamp() * 1000) - rng.randint(-50, 400)
        if exchange == "binance":
            message = {
                "e": "24hrMiniTicker",
                "E": event_time_ms,
                "s": f"{symbol}USDT",
                "c": _json_price(rng, price),
            }
        else:
            message = {
                "type": "ticker",
                "code": f"KRW-{symbol}",
                "trade_price": _json_price(rng, price),
            }
            message |= {
                "trade_volume": rng.choice((0, 0.5, "2", 30)),
                "timestamp": event_time_ms,
            }
        message |= _maybe_replace(rng, {}, {"result": None}, {"id": 1})
        frames.append(
            (seq, exchange, received_at, _encode_and_maybe_corrupt(rng, message))
        )
    return frames


def _records(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    records, offsets = [], {}
    for index, (seq, exchange, symbol, price, currency, timestamp) in enumerate(ticks):
        topic_partition = (f"crypto-prices-{exchange}", rng.randrange(2))
        offsets[topic_partition] = offsets.get(topic_partition, 0) + _maybe_replace(
            rng, 1, 2, 50
        )
        message = {
            "exchange": exchange,
            "symbol": symbol,
            "price": _json_price(rng, price),
            "currency": currency,
        }
        message["timestamp"] = _maybe_replace(
            rng,
            timestamp and timestamp.isoformat(),
            "2026-02-30T00:00:00Z",
            "2026-02-02T00:00:00",
        )
        key = _maybe_replace(rng, symbol and symbol.encode(), b"\xff")
        record = (
            seq,
            *topic_partition,
            offsets[topic_partition],
            at(index / 8 - 70),
            key or None,
            _encode_and_maybe_corrupt(rng, message),
        )
        records += [record] * _maybe_replace(rng, 1, 2, 40)
    return records


def _generate_refusals(rng: random.Random, records: list[tuple]) -> list[tuple]:
    ids = sorted({record[0] for record in records}) + [1]
    refusals = [
        (id_, attempt, f"Busy{attempt}")
        for id_ in ids
        for attempt in (1, 2, 3, 4)
        if rng.random() < 0.4
    ]
    return refusals + refusals[:20]


def _generate_capture_lines(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    def format_csv_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    header = "exchange,symbol,price,currency,timestamp"
    lines = []
    for file_id in range(5):
        lines.append((file_id, 1, header))
        for line_no, (_, *values, timestamp) in enumerate(
            ticks[file_id * 250 : file_id * 250 + 400], start=2
        ):
            line = ",".join(
                map(
                    format_csv_field,
                    [*values, timestamp and timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")],
                )
            )
            lines.append(
                (
                    file_id,
                    line_no,
                    _maybe_replace(
                        rng,
                        line,
                        "",
                        header,
                        line[:-4],
                        line + ",x",
                        '"' + line,
                        line[line.find(",") :],
                    ),
                )
            )
    return lines


def _generate_listings(rng: random.Random) -> list[tuple]:
    symbols = [*SYMBOL_WEIGHTS, *(f"K{index:03}" for index in range(125))]
    snapshots = []
    for run_id in range(0, 42, 3):
        for exchange in ("upbit", "binance", "bithumb", "wonex"):
            listed_symbols = [symbol for symbol in symbols if rng.random() < 0.95]
            body = {
                "upbit": [{"market": f"KRW-{symbol}"} for symbol in listed_symbols * 2]
                + [{"market": "HOT-AAA"}, {}],
                "binance": {
                    "symbols": [
                        {"baseAsset": s, "quoteAsset": "USDT", "status": "TRADING"}
                        for s in listed_symbols
                    ]
                    + [{}]
                },
            }.get(
                exchange, {"data": {**dict.fromkeys(listed_symbols, {}), "date": "1"}}
            )
            text = json.dumps(body)
            payload = _maybe_replace(
                rng, text, None, "<html>", text[:-1], "{}", "[]", chance=0.15
            )
            if rng.random() < 0.95:
                fetched_at = at(run_id // 6 * 600 - 800 + rng.choice((0, 0, 1)))
                snapshots.append(
                    (
                        run_id,
                        exchange,
                        fetched_at,
                        _maybe_replace(rng, 200, 503, None),
                        payload,
                    )
                )
    return snapshots


def _responses(rng: random.Random) -> list[tuple]:
    values = (
        "1365.1234565",
        "1380",
        "1.3712e3",
        "0",
        "-1",
        "0.0000004",
        "999999999.9999996",
        '"1370"',
        "null",
        "true",
    )
    payloads = [f'{{"rates":{{"KRW":{value}}}}}' for value in values * 4] + [
        None,
        "{}",
        '{"rates":[]}',
        '{"rates":{"krw":1}}',
    ]
    responses = [
        (
            response_id,
            at(rng.randrange(-800, 0, 40) + rng.choice((0, 0.5))),
            _maybe_replace(rng, 200, 429, None, chance=0.1),
            payload,
        )
        for response_id, payload in enumerate(payloads)
    ]
    return [
        *responses,
        (-2, at(5), 200, "<html>"),
        (-1, at(5), 200, '{"rates":{"KRW":1377.25}}'),
    ]


def _generate_rates(rng: random.Random) -> list[tuple]:
    pairs = [("USD", "KRW")] * 6 + [
        ("KRW", "USD"),
        ("USD", "JPY"),
        ("JPY", "KRW"),
        ("EUR", "USD"),
        ("USD", "EUR"),
    ]
    pairs += [
        ("EUR", "JPY"),
        ("EUR", "CHF"),
        ("GBP", "CHF"),
        ("AAA", "BBB"),
        ("USD", "USD"),
        ("usd", "KRW"),
    ]
    rates = []
    for id_ in range(120):
        rate = _maybe_replace(
            rng,
            Decimal(rng.randrange(1_360_000_000, 1_380_000_000)) / 10**6,
            Decimal(0),
            Decimal(-1),
            chance=0.1,
        )
        rates.append(
            (
                id_ * 5,
                *rng.choice(pairs),
                rate,
                at(max(-600, _random_second(rng) // 40 * 40)),
            )
        )
    return rates


def _generate_opportunities(rng: random.Random) -> list[tuple]:
    rows = []
    seconds = sorted(
        (_random_second(rng) // 5 * 5 for _ in range(900)),
        key=lambda second: second + _maybe_replace(rng, 0, 100, 5_000),
    )
    for second in seconds:
        buy_exchange, sell_exchange = rng.choices(("binance", "upbit", "bithumb"), k=2)
        price = _maybe_replace(
            rng,
            Decimal(rng.randrange(1, 10**7)) / 100,
            Decimal(0),
            Decimal("6.85"),
            Decimal(10**15),
        )
        spread_pct = _maybe_replace(
            rng,
            Decimal(rng.randrange(9_000, 30_000)) / 10**4,
            Decimal("-2.0001"),
            Decimal("9999.9999"),
        )
        spread = (price * spread_pct / 100).quantize(Decimal("0.01"))
        row = (
            _random_symbol(rng),
            buy_exchange,
            price,
            sell_exchange,
            price + spread,
            spread,
            spread_pct,
            Decimal(rng.choice((1370, 1371))),
            at(second),
        )
        for _ in range(_maybe_replace(rng, 1, 2, 30)):
            rows.append((len(rows) * 3 - 100, *row))
    return rows


def _generate_stored_daily_stats() -> list[tuple]:
    keys = [
        (symbol, at(day * 86_400).date())
        for symbol in ("HOT", "AAA", "GONE")
        for day in (-9, -1, 0)
    ]
    return [
        (id_, *key, *([Decimal(1)] * 3 + [4] if id_ % 2 else [None] * 4))
        for id_, key in enumerate(keys)
    ]
