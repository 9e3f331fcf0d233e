"""Tests for trade payload validation and decoding. The corrupt payloads are synthetic."""

from marketflow.operators import records
from tests.support.compare import assert_tables_equal
from tests.support.markets import timestamp_at

ACCEPTED_PAYLOADS = {
    b'{"symbol":"CED","volume":2,"price":470.0}': (".CED.B", 2, 470.0),
    b'{"symbol":"DOG","volume":-2,"price":-1.25E7}': ("ELM", -2, -1.25e7),
    b' {\n"price": 3,\t"volume" : 1, "symbol":"ASH"}\r\n': ("ASH", 1, 3.0),
    b'{"symbol":"ASH"}': ("ASH", 0, 0.0),
    b'{"symbol":"ASH","volume":null,"price":null}': ("ASH", 0, 0.0),
    b'{"symbol":"ASH","volume":-1.9,"price":"2.5e1"}': ("ASH", -1, 25.0),
    b'{"symbol":"ASH","volume":"7","price":1e-999}': ("ASH", 7, 0.0),
    b'{"symbol":"ASH","volume":2147483647.9}': ("ASH", 2**31 - 1, 0.0),
    b'{"symbol":"ASH","volume":-2147483648,"price":1}': ("ASH", -(2**31), 1.0),
    b'{"symbol":"ASH","volume":1,"price":2} {"symbol":': ("ASH", 1, 2.0),
    b'{"symbol":41,"volume":[{}],"symbol":"41","volume":3}': ("DOG", 3, 0.0),
    b'{"symbol": "true"}': ("FIR", 0, 0.0),
    rb'{"\u0073ymbol":"\u0041SH","volume":"\u0035"}': ("ASH", 5, 0.0),
    b'{"symbol":"ASH"' + b" " * 50_000 + b"}": ("ASH", 0, 0.0),
}
BAD_NUMBERS = [
    b"01",
    b"1.",
    b".5",
    b"+1",
    b"NaN",
    b"Infinity",
    b"true",
    b"[1]",
    b"{}",
    b'""',
]
BAD_NUMBERS += [b'" 1"', rb'"1\n"', b'"1,5"', b'"1d"', b'"0x1"', b'"nan"', b'"null"']
BAD_NUMBERS += [b'"+Infinity"', rb'"\"Infinity\""']
BAD_VOLUMES = [b"2147483648", b"-3e9", b"1e999", b'"NaN"']
REJECTED_PAYLOADS = {
    "malformed": [
        *[
            None,
            b"",
            b" ",
            b"null",
            b"7",
            b"{bad",
            b'[{"symbol":"ASH"}]',
            b"{'symbol':'ASH'}",
        ],
        *[
            b'{"symbol":"ASH"',
            b'{"symbol":"ASH",}',
            b'{"symbol":"A\tH"}',
            b'{symbol:"ASH"}',
        ],
        *[
            b'{"symbol":"AS\xff"}',
            b'\xef\xbb\xbf{"symbol":"ASH"}',
            b'{/**/"symbol":"ASH"}',
        ],
        *[
            b'{"Symbol":"ASH"}',
            b'{"symbol":"ASH","side":1}',
            b'{"symbol":"ASH","unparsed":null}',
        ],
        *[b'{"symbol":"ASH","volume":%s}' % number for number in BAD_VOLUMES],
        *[
            b'{"symbol":"ASH","volume":%s,"price":1.0}' % number
            for number in BAD_NUMBERS
        ],
        *[b'{"symbol":"ASH","volume":1,"price":%s}' % number for number in BAD_NUMBERS],
    ],
    "unknown_instrument": [
        b"{}",
        b'{"symbol":"NEW","price":"NaN"}',
        *[
            b'{"symbol":%s}' % text
            for text in (b'".CED.B"', b'"ash"', b'"ASH "', b'""', b"null")
        ],
        *[
            b'{"symbol":%s}' % value
            for value in (b"41", b"true", b'["ASH"]', b'{"a":1,"a":2}')
        ],
    ],
    "not_finite": [
        b'{"symbol":"ASH","volume":1,"price":%s}' % price
        for price in (b'"NaN"', b'"Infinity"', b'"-Infinity"', b"1e999", b" -1e999")
    ],
}


def decode(market_of, payloads):
    market = market_of(
        trade_log=[
            (seq, timestamp_at(0), "BAY", payload, None)
            for seq, payload in enumerate(payloads)
        ]
    )
    decoded_df = records.decode_trade_log(market.read("trade_log"), market.instruments)
    return dict(zip(payloads, decoded_df.orderBy("seq").collect(), strict=True))


def test_accepted_payloads(market_of):
    decoded = decode(market_of, list(ACCEPTED_PAYLOADS))
    assert {
        payload: (row.symbol, row.volume, row.price) for payload, row in decoded.items()
    } == ACCEPTED_PAYLOADS
    assert {row.status for row in decoded.values()} == {"accepted"}


def test_rejected_payloads_keep_raw_bytes_and_have_null_fields(market_of):
    expected = {
        payload: status
        for status, payloads in REJECTED_PAYLOADS.items()
        for payload in payloads
    }
    decoded = decode(market_of, list(expected))
    assert {payload: row.status for payload, row in decoded.items()} == expected
    assert all(row.payload == payload for payload, row in decoded.items())
    assert {
        (row.code, row.symbol, row.volume, row.price) for row in decoded.values()
    } == {(None, None, None, None)}


def test_trade_encode_decode_round_trip(market_of, awkward_rows):
    market = market_of(trades=awkward_rows["trades"])
    encoded_df = records.encode_trade_records(
        records.with_instrument_code(market.trades, market.instruments)
    )
    decoded_df = records.decode_trade_log(encoded_df, market.instruments)
    assert_tables_equal(
        decoded_df.select(*market.trades.columns), market.trades.toArrow()
    )
