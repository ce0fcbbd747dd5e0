"""Analytics for support calls and chats: language, translation, sentiment and topics on Spark."""

__version__ = "0.1.0"
