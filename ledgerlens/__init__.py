"""ledgerlens: payment-scheme, card and online-shop analytics as Spark DataFrame jobs."""

__version__ = "0.1.0"
