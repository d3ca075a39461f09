"""Pump-and-dump surveillance over hourly market candles, built on Spark."""

from candlewatch.config import FULL, SCREENED, Profile
from candlewatch.session import build_session
from candlewatch.sources.warehouse import Locations

__all__ = ["FULL", "SCREENED", "Locations", "Profile", "build_session"]
