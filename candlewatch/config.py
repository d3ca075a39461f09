"""Constants, column names and thresholds shared by all jobs."""

from dataclasses import dataclass, replace
from typing import Literal

# The tracked exchanges, in order of preference, and the quote currency of the tracked markets.
EXCHANGES = ("mexc", "kucoin")
QUOTE = "USDT"

# The exchanges monitored by default: all except the largest.
SMALLER_EXCHANGES = ("kucoin", "orvanex", "tidelbit", "quorrax", "belmyx")

# Maximum number of attempts per request. Attempts are numbered from 0.
MAX_ATTEMPTS = 5

DAY_HOURS = 24
WEEK_HOURS = 168

SERIES_KEY = ("exchange", "symbol")
CANDLE_KEY = (*SERIES_KEY, "ts")
REQUEST_KEY = ("run_id", *SERIES_KEY)
WINDOW = (*SERIES_KEY, "as_of")

OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")
RETURN_COLUMNS = tuple(f"r_{column}" for column in OHLCV_COLUMNS)

# Input features, in the order that every classifier expects.
FEATURE_COLUMNS = tuple(
    f"{statistic}_{column}"
    for column in ("close", "open", "high", "low", "volume")
    for statistic in ("mean", "std", "min", "max")
)

# The active models: one in the tree table and one in the serialized classifier table.
CURRENT_MODEL = "current"
CURRENT_MODEL_FILE = "classifier.json"


@dataclass(frozen=True)
class Profile:
    """Settings for computing features from candles.

    Attributes:
        screen: keep a series only if it contains its symbol's peak trading hour and that candle is a spike.
        zero_volume: replace a zero volume with the series' non-zero ``"mean"``, or with ``"null"``.
        forward_fill: fill a missing OHLCV value with the series' last known value.
        as_stored: treat every write as a candle, without deduplicating, and sort by write order instead of time.
        float32: cast OHLCV values to single precision before cleaning.
        min_candles: minimum number of candles a series needs to be scored.
        min_ratio: minimum high-to-low ratio of a spike.
        min_notional: notional volume, in the quote currency, that a spike must exceed.
        exchanges: the exchanges to score.
        preference: exchange order for breaking ties, highest priority first. All others follow by name.
    """

    screen: bool
    zero_volume: Literal["mean", "null"]
    forward_fill: bool
    as_stored: bool = False
    float32: bool = False
    min_candles: int = 160
    min_ratio: float = 2.0
    min_notional: float = 10_000.0
    exchanges: tuple[str, ...] = EXCHANGES
    preference: tuple[str, ...] = EXCHANGES

    def __post_init__(self) -> None:
        if self.zero_volume not in ("mean", "null"):
            raise ValueError(
                f"zero_volume must be 'mean' or 'null', not {self.zero_volume!r}"
            )
        if not self.exchanges:
            raise ValueError("a profile needs at least one exchange")

    @property
    def order(self) -> str:
        """The column used to sort candles within a series."""
        return "candle_id" if self.as_stored else "ts"


FULL = Profile(screen=False, zero_volume="mean", forward_fill=True)
SCREENED = Profile(screen=True, zero_volume="null", forward_fill=False)
FULL_AS_STORED = replace(FULL, as_stored=True)
SCREENED_AS_STORED = replace(SCREENED, as_stored=True)
