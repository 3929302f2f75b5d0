"""On-chain activity, market data and volatility risk analytics on Spark."""

__version__ = "0.1.0"
