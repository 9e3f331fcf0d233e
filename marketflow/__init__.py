"""Market-data analytics on Spark: traded value, market caps, indexes, boards and submissions."""

from marketflow.market import Market
from marketflow.session import build_session

__all__ = ["Market", "build_session"]
