"""Schemas, keys and partitioning of every table that jobs read or write."""

from candlewatch.config import CANDLE_KEY, OHLCV_COLUMNS, REQUEST_KEY, SERIES_KEY
from candlewatch.sources.tables import BY_RUNS, BY_SYMBOL, TableLayout, by_day

_SERIES = "exchange string, symbol string"
_REQUEST = f"run_id bigint, {_SERIES}"
_MEASURES = ", ".join(f"{name} double" for name in OHLCV_COLUMNS)
_CANDLE = f"{_SERIES}, ts timestamp, {_MEASURES}"

# Read-only input tables.

STORED_CANDLES = TableLayout(
    "stored_candles",
    f"candle_id bigint, ts timestamp, exchange string, coin_name string, {_MEASURES}, stored_at timestamp",
)
STORED_ALERTS = TableLayout(
    "stored_alerts", "alert_id bigint, ts timestamp, exchange string, coin_name string"
)
MARKET_LISTINGS = TableLayout("market_listings", f"{_SERIES}, loaded_at timestamp")
FETCH_RUNS = TableLayout(
    "fetch_runs", "run_id bigint, started_at timestamp, from_date string, n_candles int"
)
FETCH_RESPONSES = TableLayout(
    "fetch_responses",
    f"response_id bigint, {_REQUEST}, since timestamp, n_candles int, attempt int,"
    " error string, payload string, received_at timestamp",
)
CANDLE_EXPORTS = TableLayout(
    "candle_exports", "line_id bigint, file_name string, line_text string"
)
MODEL_TREES = TableLayout(
    "model_trees",
    "tree_id bigint, model_name string,"
    " nodes array<struct<feature: string, threshold: float, yes_pos: int, no_pos: int, weight: double>>",
)
MODEL_FILES = TableLayout(
    "model_files", "file_id bigint, file_name string, content string"
)
PUMP_LABELS = TableLayout(
    "pump_labels",
    f"label_id bigint, {_SERIES}, as_of timestamp, pumped int, labelled_at timestamp",
)

# Candle tables. A history row's source is 'store', 'response' or 'export'; source_id is its ID in that source.

HISTORY = TableLayout(
    "history",
    f"{_CANDLE}, source string, source_id bigint, stored_at timestamp, takes_over boolean",
    CANDLE_KEY,
    by_day(),
)
SETTLED_CANDLES = TableLayout(
    "settled_candles",
    f"{_CANDLE}, candle_id bigint, is_closed boolean, first_id bigint",
    CANDLE_KEY,
    by_day(),
)
NARROW_CANDLES = TableLayout(
    "narrow_candles", _CANDLE.replace("double", "float"), CANDLE_KEY
)
LIVE_CANDLES = TableLayout("live_candles", STORED_CANDLES.schema, ("candle_id",))
ARCHIVED_CANDLES = TableLayout(
    "archived_candles", STORED_CANDLES.schema, ("candle_id",), by_day()
)
VALID_CANDLES = TableLayout("valid_candles", STORED_CANDLES.schema, ("candle_id",))

# Quarantine tables and ingestion reports.

INVALID_CANDLES = TableLayout(
    "invalid_candles",
    f"{STORED_CANDLES.schema}, no_value boolean, bad_price boolean, bad_volume boolean,"
    " bad_range boolean, off_hour boolean",
    ("candle_id",),
)
INGESTED_FILES = TableLayout(
    "ingested_files",
    "job string, input string, path string, size bigint, modified_at timestamp",
    ("job", "input", "path", "size", "modified_at"),
)
MALFORMED_RESPONSES = TableLayout(
    "malformed_responses",
    f"response_id bigint, {_REQUEST}, reason string, payload string",
    ("response_id",),
    BY_RUNS,
)
REJECTED_LINES = TableLayout(
    "rejected_lines",
    f"{CANDLE_EXPORTS.schema}, reason string",
    ("file_name", "line_id"),
)
MISSING_MARKETS = TableLayout(
    "missing_markets", f"{_REQUEST}, n_attempts bigint, reason string", REQUEST_KEY
)
INCOMPLETE_REQUESTS = TableLayout(
    "incomplete_requests", f"{_REQUEST}, n_attempts bigint, n_received int", REQUEST_KEY
)

# Alert tables. New alerts include all stored_alerts columns, so readers can use either table. An alert's origin
# is the profile that raised it ('screened' or 'full'), or 'stored' if it was merged in from stored_alerts.

ALERTS = TableLayout("alerts", f"{STORED_ALERTS.schema}, origin string", ("coin_name",))
FEED = TableLayout("feed", "value string", file_format="text")

# Model tables.

MODEL_INPUTS = TableLayout(
    "model_inputs",
    f"{_SERIES}, features array<double>, feature_names array<string>",
    SERIES_KEY,
)
TRAINED_MODEL = TableLayout(
    "trained_model", f"{MODEL_TREES.schema}, feature_names array<string>", ("tree_id",)
)
IMPORTED_MODEL = TableLayout("imported_model", TRAINED_MODEL.schema, ("tree_id",))
CALIBRATIONS = TableLayout(
    "calibrations", "model_name string, a double, b double", ("model_name",)
)

# Streaming outputs and the state persisted between micro-batches.

ACCEPTED_REQUESTS = TableLayout(
    "accepted_requests", f"{_REQUEST}, response_id bigint", REQUEST_KEY, BY_RUNS
)
FAILED_ATTEMPTS = TableLayout(
    "failed_attempts", f"{_REQUEST}, attempts int", REQUEST_KEY, BY_RUNS
)
FAILED_REQUESTS = TableLayout("failed_requests", _REQUEST, REQUEST_KEY, BY_RUNS)
FIRST_ALERTS = TableLayout(
    "first_alerts",
    "symbol string, exchange string, detected_at timestamp, alert_id bigint",
    ("symbol",),
)
PEAKS = TableLayout(
    "peaks",
    "candle_id bigint, symbol string, exchange string, ts timestamp, volume double, passes boolean",
    ("candle_id",),
    by_day(),
)
CURRENT_PEAKS = TableLayout(
    "current_peaks", f"{PEAKS.schema}, batch_id bigint", ("symbol",), BY_SYMBOL
)
READY_SERIES = TableLayout(
    "ready_series",
    f"{_SERIES}, candle_id bigint, ready_at timestamp, n_candles bigint",
    SERIES_KEY,
)
SERIES_PROGRESS = TableLayout(
    "series_progress",
    f"{_SERIES}, n_candles bigint, volume double, batch_id bigint",
    SERIES_KEY,
    BY_SYMBOL,
)
WEEK_TOTALS = TableLayout(
    "week_totals",
    f"{_SERIES}, week_end timestamp, n_candles bigint, total_volume double, top_high double, bottom_low double,"
    " batch_id bigint",
    (*SERIES_KEY, "week_end"),
    by_day("week_end"),
)
ARRIVAL_LAG = TableLayout(
    "arrival_lag",
    "exchange string, hour_start timestamp, n_writes bigint, n_open bigint, n_late bigint, max_lag_seconds bigint",
    ("exchange", "hour_start"),
)
FOLLOWED_ALERTS = TableLayout(
    "followed_alerts",
    f"alert_id bigint, {_SERIES}, detected_at timestamp",
    ("alert_id",),
    by_day("detected_at"),
)
_FOLLOWED = "ts timestamp, low double, close double, volume double"
FOLLOWED_CANDLES = TableLayout(
    "followed_candles",
    f"{_SERIES}, {_FOLLOWED}, candle_id bigint",
    CANDLE_KEY,
    by_day(),
)
ALERT_FOLLOWUP = TableLayout(
    "alert_followup",
    f"{FOLLOWED_ALERTS.schema}, {_FOLLOWED}",
    ("alert_id", "ts"),
    by_day(),
)
SPIKED_SYMBOLS = TableLayout("spiked_symbols", "symbol string", ("symbol",))
# One row with a null symbol, plus one row per series flagged so far in the open hour.
DETECTION_PROGRESS = TableLayout("detection_progress", f"open_hour bigint, {_SERIES}")

TABLE_NAMES = frozenset(
    layout.name
    for layout in list(globals().values())
    if isinstance(layout, TableLayout)
)


def seen_candles_layout(stream_name: str) -> TableLayout:
    """Return the layout of a stream's deduplication state: each processed candle's key and batch ID."""
    return TableLayout(
        f"{stream_name}_seen",
        f"{_SERIES}, ts timestamp, batch_id bigint",
        CANDLE_KEY,
        by_day(),
    )


def resampled_candles_layout(hours: int) -> TableLayout:
    """Return the layout of the history resampled to an interval of ``hours`` hours."""
    return TableLayout(f"candles_{hours}h", _CANDLE, CANDLE_KEY)
