"""Registry of all runnable jobs and reports, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from candlewatch.plans import (
    alerting,
    detection,
    ingestion,
    learning,
    scoring,
    screening,
    series,
    store,
)
from candlewatch.streaming import alerts as alert_streams
from candlewatch.streaming import candles as candle_streams
from candlewatch.streaming import detection as detection_stream
from candlewatch.streaming import responses as response_streams

_MODULES = (
    *(detection, ingestion, store, screening, series, scoring, learning, alerting),
    *(detection_stream, candle_streams, response_streams, alert_streams),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "where"]
}
