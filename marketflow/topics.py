"""Topic, key and header names. External publishers and consumers depend on these exact values."""

# Input logs.
TRADES = "t-raw-trades"
SHARES = "t-outstanding-shares"

# Metric logs.
WORTH = "t-sum-trade-worth"
TOTAL_WORTH = "t-total-sum-trade-worth"
HIGH_PRICE = "t-max-symbol-price"
LOW_PRICE = "t-min-symbol-price"
MARKET_CAP = "t-symbol-market-cap"
INDEXES = "t-indexes"
# Topic for the plain total when the compounded total is published to the grand total topic.
PLAIN_TOTAL_WORTH = "t-plain-total-trade-worth"

# The only record key in the grand total topic.
TOTAL_KEY = "TOTAL"

# Headers that mark a trade record as a request, and the suffix for reply topic names.
CORRELATION_HEADER = "CorrelationID"
REPLY_TOPIC_HEADER = "ReplyTopic"
REPLY_SUFFIX = "-reply"

# Maps each per-symbol topic to the board column it populates.
BOARD_COLUMNS = {
    WORTH: "worth",
    HIGH_PRICE: "high_price",
    LOW_PRICE: "low_price",
    MARKET_CAP: "market_cap",
}
