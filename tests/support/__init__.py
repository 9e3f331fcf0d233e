"""Test helpers: table comparison, synthetic market data and row-by-row reference models."""
