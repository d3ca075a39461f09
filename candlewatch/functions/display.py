"""Display formatting for the alert feed."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, lit, replace, to_json, upper


def compact_symbol(symbol: Column | str) -> Column:
    """Remove the slash from a symbol, e.g. ``ABC/USDT`` becomes ``ABCUSDT``."""
    return replace(symbol, lit("/"))


def exchange_label(exchange: Column | str) -> Column:
    """Uppercase an exchange name, e.g. ``mexc`` becomes ``MEXC``."""
    return upper(exchange)


def ticker(label: Column | str, pair: Column | str) -> Column:
    """Build the ticker used by charting services, e.g. ``MEXC:ABCUSDT``."""
    return concat_ws(":", label, pair)


def headline(
    pair: Column | str, label: Column | str, detected_at: Column | str
) -> Column:
    """Build the title of an alert's chart."""
    return concat_ws(" - ", pair, label, detected_at)


def format_feed_line(
    pair: Column | str, label: Column | str, detected_at: Column | str
) -> Column:
    """Format an alert as a single-line JSON array of three strings."""
    return to_json(array(pair, label, detected_at))
