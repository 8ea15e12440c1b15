"""Order analytics for an online marketplace, built on PySpark."""

from marketloom.session import build_session
from marketloom.sources.marketplace import Marketplace

__all__ = ["Marketplace", "build_session"]
