"""Validation of the typed feeds against the instrument list. All string comparisons are exact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from marketflow.plans.lookup import lookup_join

# Spark sorts NaN above infinity, so this rules out both.
FINITE_PRICE = "abs(price) < double('Infinity')"


def listed(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the rows whose ``symbol`` matches an instrument's ticker."""
    return lookup_join(df, instruments.select("symbol"), "symbol", "left_semi")


def filter_rejected_updates(updates: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the share updates that :func:`listed` drops, with ``reject_reason`` added."""
    unlisted = lookup_join(updates, instruments.select("symbol"), "symbol", "left_anti")
    return unlisted.withColumn("reject_reason", lit("unknown_instrument"))


def filter_valid_trades(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the trades without a :func:`reject reason <with_reject_reason>`.

    Zero and negative prices and volumes are accepted.
    """
    return listed(feed.filter(f"volume IS NOT NULL AND {FINITE_PRICE}"), instruments)


def positive_trades(trades: DataFrame) -> DataFrame:
    """Return the trades with a positive volume and price."""
    return trades.filter("volume > 0 AND price > 0")


def with_reject_reason(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first validation check that a trade fails, or null."""
    joined = lookup_join(
        feed, instruments.selectExpr("symbol", "true AS _listed"), "symbol", "left"
    )
    reason = expr(f"""
        CASE WHEN volume IS NULL OR price IS NULL THEN 'malformed'
             WHEN _listed IS NULL THEN 'unknown_instrument'
             WHEN NOT {FINITE_PRICE} THEN 'not_finite' END""")
    return joined.withColumn("reject_reason", reason).drop("_listed")


def rejected_trades(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the trades that :func:`filter_valid_trades` drops, with ``reject_reason`` added."""
    return with_reject_reason(feed, instruments).filter("reject_reason IS NOT NULL")


def resolve_instruments(feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Look up each trade's instrument by ticker, falling back to the instrument code."""

    def build_lookup(column: str) -> DataFrame:
        return instruments.selectExpr(
            f"{column} AS name", f"struct(symbol, code, company) AS by_{column}"
        )

    trades = feed.selectExpr("seq", "symbol AS name")
    for column in ("symbol", "code"):
        trades = lookup_join(trades, build_lookup(column), "name", "left")
    return trades.selectExpr(
        "seq",
        """CASE WHEN by_symbol IS NOT NULL THEN 'ticker'
                WHEN by_code IS NOT NULL THEN 'code' ELSE 'none' END AS matched_by""",
        "coalesce(by_symbol, by_code) AS instrument",
    ).select("seq", "matched_by", "instrument.*")
