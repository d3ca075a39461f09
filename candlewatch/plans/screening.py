"""Reports on screening results, missed spikes and co-occurring spikes."""

from pyspark.sql import DataFrame, SparkSession

from candlewatch.config import CANDLE_KEY, OHLCV_COLUMNS, SCREENED, WEEK_HOURS, Profile
from candlewatch.functions.market import on_exchanges
from candlewatch.operators import screen, spikes
from candlewatch.operators.alerts import with_alert_status
from candlewatch.operators.features import transform_by_profile
from candlewatch.operators.history import transform_history
from candlewatch.sources.warehouse import Warehouse, LocationsLike


def peak_volume_candles(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = SCREENED
) -> DataFrame:
    """Return each symbol's peak-volume candle across exchanges, with its price range and liquidity flags."""
    return screen.with_spike_flags(
        _find_peaks(Warehouse(spark, where), profile), profile
    )


def screened_candles(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = SCREENED
) -> DataFrame:
    """Return the full candle series of the symbols that pass the screen."""
    return transform_by_profile(
        Warehouse(spark, where).writes(),
        profile,
        lambda candles: candles.select(*CANDLE_KEY, *OHLCV_COLUMNS),
    )


def screen_threshold_sweep(
    spark: SparkSession,
    where: LocationsLike,
    *,
    ratios: tuple[float, ...] = (1.25, 1.5, 2.0, 3.0, 5.0),
    notionals: tuple[int, ...] = (0, 1_000, 10_000, 100_000),
) -> DataFrame:
    """Count the total and already-alerted symbols that would pass the screen for each threshold combination."""
    tables = Warehouse(spark, where)
    peaks = with_alert_status(
        _find_peaks(tables, SCREENED).filter(on_exchanges()), tables.alerts()
    )
    return screen.sweep_thresholds(peaks, ratios, notionals)


def missed_spikes(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = SCREENED
) -> DataFrame:
    """Return the spikes that the screen misses because it checks only each symbol's peak-volume candle."""
    writes = Warehouse(spark, where).writes()
    return screen.transform_spiking_symbols(
        writes, profile, lambda candles: screen.find_missed_spikes(candles, profile)
    )


def cross_exchange_check(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = SCREENED
) -> DataFrame:
    """Distinguish single-exchange spikes from moves that also occurred on other exchanges in the same hour."""
    writes = Warehouse(spark, where).writes()
    return screen.transform_spiking_symbols(
        writes,
        profile,
        lambda candles: screen.compare_peaks_across_exchanges(candles, profile),
    )


def spike_groups(
    spark: SparkSession, where: LocationsLike, *, profile: Profile = SCREENED
) -> DataFrame:
    """Find connected components of symbols linked by same-hour spikes, which may indicate coordinated schemes."""
    return spikes.groups(
        spikes.find_spike_keys(Warehouse(spark, where).writes(), profile),
        profile.exchanges,
    )


def repeat_spike_episodes(
    spark: SparkSession,
    where: LocationsLike,
    *,
    profile: Profile = SCREENED,
    hours: int = WEEK_HOURS,
) -> DataFrame:
    """Group each symbol's spikes into episodes (one week by default) to reveal repeat pumps hidden by alert deduplication."""
    return spikes.group_into_episodes(
        spikes.find_spike_keys(Warehouse(spark, where).writes(), profile),
        hours,
        profile.exchanges,
    )


def _find_peaks(tables: Warehouse, profile: Profile) -> DataFrame:
    return transform_history(
        tables.writes(), lambda candles: screen.peaks(candles, profile)
    )
