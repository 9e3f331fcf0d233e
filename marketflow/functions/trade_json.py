"""Encode and decode UTF-8 trade payloads: ``{"symbol":"<code>","volume":200,"price":37.97}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit

from marketflow.functions.text import shortest_decimal

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# The exact format publishers write. Matches are split on delimiters, bypassing the JSON parser.
_CANONICAL_PAYLOAD_PATTERN = r'\A\{"symbol":"\w*+","volume":-?(?:0|[1-9]\d*+),"price":-?(?:0|[1-9]\d*+)\.\d++\}\z'
# Matches the start of a non-string JSON value after the parser has converted it to a string.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[-0-9"\[{]|true|false)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unparsed')"
)


def encode_trade() -> Column:
    """Encode the ``code``, ``volume`` and ``price`` columns as JSON. Codes need no escaping."""
    prefix = expr(
        """concat('{"symbol":"', code, '","volume":', string(volume), ',"price":')"""
    )
    return concat(prefix, shortest_decimal("price"), lit("}")).cast("binary")


def decode_trade(records_df: DataFrame) -> DataFrame:
    """Parse ``payload`` and add the ``well_formed``, ``code``, ``volume`` and ``price`` columns.

    A well-formed payload is a strict JSON object with no fields other than symbol, volume and
    price. Trailing text is ignored, and duplicate keys take the last value. Numbers may be quoted,
    and default to 0 if null or missing. The volume is truncated and must fit in 32 bits. ``code``
    is null unless the symbol is a JSON string. The other columns are undefined where
    ``well_formed`` is false.
    """
    input_cols = [f"`{name}`" for name in records_df.columns]
    text_df = records_df.selectExpr(
        *input_cols,
        "string(payload) AS _text",
        f"string(payload) RLIKE r'{_CANONICAL_PAYLOAD_PATTERN}' AS _plain",
    )
    parsed_df = text_df.selectExpr(
        "*",
        f"""CASE WHEN NOT _plain AND is_valid_utf8(_text) AND array_size(array_except(
                json_object_keys(_text), array('symbol', 'volume', 'price'))) = 0
            THEN from_json(
                _text, 'symbol string, volume string, price string, unparsed string', {_STRICT_JSON_OPTIONS})
            END AS _json""",
    )
    fields_df = parsed_df.selectExpr(
        *input_cols,
        "_plain OR (_json IS NOT NULL AND _json.unparsed IS NULL) AS _parsed",
        f"""CASE WHEN _plain THEN substring_index(substring_index(_text, '"', 4), '"', -1)
                 WHEN _json.symbol IS NULL THEN NULL
                 WHEN _json.symbol NOT RLIKE r'{_MAYBE_NON_STRING_PATTERN}' OR {_is_json_string_sql("symbol")}
                 THEN _json.symbol END AS _code""",
        rf"""try_cast(
            CASE WHEN _plain THEN substring_index(substring_index(_text, ',', 2), ':', -1)
                 WHEN _json.volume IS NULL THEN '0'
                 WHEN _json.volume RLIKE r'\A{_JSON_NUMBER_PATTERN}\z' THEN _json.volume
            END AS double) AS _volume""",
        # The parser returns a number that overflows a double as "Infinity", including the quotes.
        rf"""try_cast(
            CASE WHEN _plain THEN substring_index(substring_index(_text, ':', -1), '}}', 1)
                 WHEN _json.price IS NULL THEN '0'
                 WHEN _json.price RLIKE r'\A(?:{_JSON_NUMBER_PATTERN}|NaN|-?Infinity)\z' THEN _json.price
                 WHEN startswith(_json.price, '"') AND NOT {_is_json_string_sql("price")} THEN 'Infinity'
            END AS double) AS _price""",
    )
    volume_fits_int32 = "_volume > -2147483649D AND _volume < 2147483648D"
    # The generator blocks predicate pushdown, which would repeat the parsing in each later filter.
    return fields_df.selectExpr(
        *input_cols,
        f"""inline(array(struct(
            (_parsed AND {volume_fits_int32} AND _price IS NOT NULL) IS TRUE AS well_formed,
            _code AS code,
            CASE WHEN {volume_fits_int32} THEN int(_volume) END AS volume,
            _price AS price)))""",
    )


def _is_json_string_sql(field: str) -> str:
    """Return SQL that checks if a field is a JSON string. It reparses, so use as a last resort."""
    return (
        f"(schema_of_variant(from_json(_text, '{field} variant').{field}) <=> 'STRING')"
    )
