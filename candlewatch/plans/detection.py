"""Detection jobs that raise alerts, and diagnostic reports that explain their results."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, isnull, lit, when

from candlewatch.config import (
    CURRENT_MODEL,
    CURRENT_MODEL_FILE,
    FEATURE_COLUMNS,
    FULL,
    SCREENED,
    SCREENED_AS_STORED,
    SERIES_KEY,
    SMALLER_EXCHANGES,
    WEEK_HOURS,
    Profile,
)
from candlewatch.functions.market import is_true, on_exchanges
from candlewatch.functions.times import (
    HOUR,
    elapsed_micros,
    floor_div,
    floor_hour,
    timestamp_literal,
)
from candlewatch.models.trees import TreeModel, filter_flagged, load_models, score
from candlewatch.operators import alerts
from candlewatch.operators.cleaning import clean_returns
from candlewatch.operators.features import (
    SCREEN_OUT_REASONS,
    transform_by_profile,
    compute_screening_outcomes,
    series_features,
    summarize,
)
from candlewatch.operators.history import (
    transform_history,
    resample_candles,
    get_time_range,
    filter_trailing_window,
)
from candlewatch.operators.screen import (
    transform_spiking_symbols,
    collect_symbol_summary,
)
from candlewatch.operators.skew import transform_per_symbol
from candlewatch.operators.weeks import compute_rolling_week_features
from candlewatch.operators.windows import top_n_per_group
from candlewatch.plans.ingestion import ingest
from candlewatch.plans.scoring import load_external_classifier
from candlewatch.session import checkpoint, run_concurrently
from candlewatch.sources import layouts
from candlewatch.sources.history import NON_STORE_RANK
from candlewatch.sources.warehouse import Warehouse, LocationsLike, to_alert_rows


def hourly_run(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = CURRENT_MODEL,
    run_time: datetime | None = None,
    profile: Profile = SCREENED,
    first_run: int | None = None,
) -> DataFrame:
    """Run the hourly job: ingest fetched candles, screen and score the history, and record new alerts.

    Each step is idempotent, so an interrupted run can be completed by rerunning it. The options match
    those of ``ingest_candles`` and ``detect_screened``; the profile's exchanges apply to both.
    """
    tables = Warehouse(spark, where)
    ingest(tables, profile.exchanges, first_run)
    return _detect_and_record(tables, model_name, profile, run_time)


def detect_screened(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = CURRENT_MODEL,
    run_time: datetime | None = None,
    profile: Profile = SCREENED,
) -> DataFrame:
    """Score symbols whose peak-volume hour is a spike, and record alerts for flagged symbols with no prior alert.

    Candles after ``run_time`` are ignored. It defaults to the latest candle timestamp.
    """
    return _detect_and_record(Warehouse(spark, where), model_name, profile, run_time)


def detect_full(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = CURRENT_MODEL,
    run_time: datetime | None = None,
    profile: Profile = FULL,
) -> DataFrame:
    """Score all eligible series without screening, and record alerts for flagged symbols with no prior alert."""
    return _detect_and_record(Warehouse(spark, where), model_name, profile, run_time)


def detect_past_week(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = CURRENT_MODEL,
    run_time: datetime | None = None,
    profile: Profile = SCREENED,
    hours: int = WEEK_HOURS,
) -> DataFrame:
    """Run screened detection on the trailing week only, so older spikes neither trigger nor suppress alerts."""
    return _detect_and_record(
        Warehouse(spark, where), model_name, profile, run_time, hours
    )


def detect_with_external_model(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_file: str = CURRENT_MODEL_FILE,
    model_path: str | None = None,
    run_time: datetime | None = None,
    profile: Profile = SCREENED,
) -> DataFrame:
    """Run detection with a user-supplied classifier, and record alerts for flagged symbols with no prior alert.

    The classifier is loaded from the XGBoost JSON, ONNX or pickle file at ``model_path`` if given, otherwise from
    ``model_file`` in the ``model_files`` table. A missing or unreadable model fails before anything is written.
    """
    tables = Warehouse(spark, where)
    classify = load_external_classifier(tables, model_file, model_path)
    features, as_of = _compute_features_as_of(tables, profile, run_time)
    candidate_alerts = alerts.to_alerts(
        classify(features).filter("pumped = 1"), as_of, profile.preference
    )
    return record_alerts(tables, candidate_alerts, profile)


def watch_chosen_exchanges(
    spark: SparkSession,
    where: LocationsLike,
    *,
    exchanges: tuple[str, ...] = SMALLER_EXCHANGES,
    model_name: str = CURRENT_MODEL,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the hourly job for the given ``exchanges`` and return the status of each of their series.

    Each row has the series' candle count, the number of candles missing from the raw store, its margin if scored,
    and ``detected_at`` if this run raised its alert. Peaks are still computed across all exchanges.
    """
    tables = Warehouse(spark, where)
    profile = replace(SCREENED, exchanges=exchanges)
    model = load_model(tables, model_name)
    ingest(tables, exchanges)
    count_aggs = expr("count(*) AS n_candles"), expr(
        f"count_if(candle_id = {NON_STORE_RANK}) AS n_fetched"
    )
    outcomes = transform_history(
        tables.writes(until=run_time),
        lambda candles: compute_screening_outcomes(candles, profile, *count_aggs),
    )
    scored = _score_and_record_alerts(
        tables, outcomes.filter(on_exchanges(exchanges)), model, profile, run_time
    )
    return scored.select(*SERIES_KEY, "n_candles", "n_fetched", "margin", "detected_at")


def detect_at_candle_size(
    spark: SparkSession,
    where: LocationsLike,
    *,
    hours: int = 2,
    model_name: str = CURRENT_MODEL,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run screened detection on candles resampled to ``hours``, to catch pumps not visible in any single hour.

    The resampled history is saved to the ``candles_<hours>h`` table. Every series whose peak passes the screen
    is returned, regardless of length, with its candle count, missing period count, margin and new-alert flag.
    """
    if hours < 1:
        raise ValueError("a candle lasts at least one hour")
    tables = Warehouse(spark, where)
    model = load_model(tables, model_name)
    resampled = transform_history(
        tables.writes(until=run_time), lambda candles: resample_candles(candles, hours)
    )
    resampled = tables.snapshot(layouts.resampled_candles_layout(hours)).replace(
        resampled
    )
    n_periods = floor_div(elapsed_micros(F.min("ts"), F.max("ts")), hours * HOUR) + 1
    n_missing = (n_periods - count("*")).alias("n_missing")
    aggregates = (
        expr("min(peak.ts) AS peak_ts"),
        expr("count(*) AS n_candles"),
        n_missing,
    )
    outcomes = transform_spiking_symbols(
        resampled,
        SCREENED,
        lambda candles: compute_screening_outcomes(candles, SCREENED, *aggregates),
        transform_per_symbol,
    )
    scored = _score_and_record_alerts(
        tables,
        outcomes.filter(~is_true(col("outcome").isin(*SCREEN_OUT_REASONS))),
        model,
        SCREENED,
        run_time,
    )
    new_alert = isnotnull("detected_at").alias("new_alert")
    return scored.select(
        *SERIES_KEY, "peak_ts", "n_candles", "n_missing", "margin", new_alert
    )


def detect_as_stored(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = CURRENT_MODEL,
    run_time: datetime | None = None,
    profile: Profile = SCREENED_AS_STORED,
) -> DataFrame:
    """Dry-run detection on the raw store, in write order and including duplicates. No alerts are recorded.

    This reproduces a system without deduplication, which is useful for validating a migration.
    """
    tables = Warehouse(spark, where)
    return alerts.filter_never_alerted(
        _find_alerts(tables, model_name, profile, run_time), tables.alerts()
    )


def merge_alert_history(
    spark: SparkSession, where: LocationsLike, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Backfill the alert table with one alert per symbol, preferring recorded, then screened, then full-profile alerts.

    Afterwards the table is self-contained, so the stored alerts and their duplicates can be retired.
    """
    tables = Warehouse(spark, where)
    alert_table = tables.appended(layouts.ALERTS)
    alerts_per_profile = _find_with_both_profiles(tables, model_name)
    alert_table.add(to_alert_rows(alerts.first_alerts(tables.alerts()), "stored"))
    for profile, candidate_alerts in zip((SCREENED, FULL), alerts_per_profile):
        record_alerts(tables, candidate_alerts, profile)
    return alert_table.read().selectExpr(
        "coin_name AS symbol", "exchange", "ts AS detected_at", "origin"
    )


def detection_funnel(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = CURRENT_MODEL,
    profile: Profile = SCREENED,
) -> DataFrame:
    """Return the stage at which screened detection filtered out each series, or ``alerted`` if it passed them all."""
    tables = Warehouse(spark, where)
    outcomes = transform_history(
        tables.writes(), lambda candles: compute_screening_outcomes(candles, profile)
    )
    scored = _with_alert_status_and_margin(
        tables, outcomes, load_model(tables, model_name)
    )
    scoring_outcome = "CASE WHEN margin <= 0 THEN 'not_flagged' WHEN already_alerted THEN 'already_alerted' ELSE 'alerted' END"
    return scored.selectExpr(
        *SERIES_KEY, f"coalesce(outcome, {scoring_outcome}) AS outcome", "margin"
    )


def profile_comparison(
    spark: SparkSession, where: LocationsLike, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Compare the exchange on which each profile flags each symbol, to show what screening misses or adds."""
    screened_alerts, full_alerts = _find_with_both_profiles(
        Warehouse(spark, where), model_name
    )
    symbols = full_alerts.selectExpr("symbol", "exchange AS full_exchange").join(
        screened_alerts.selectExpr("symbol", "exchange AS screened_exchange"),
        "symbol",
        "full",
    )
    verdict = """CASE WHEN screened_exchange IS NULL THEN 'full_only'
                      WHEN full_exchange IS NULL THEN 'screened_only'
                      WHEN full_exchange = screened_exchange THEN 'same'
                      ELSE 'other_exchange' END"""
    return symbols.withColumn("verdict", expr(verdict))


def cleaning_sensitivity(
    spark: SparkSession, where: LocationsLike, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Compare each screened series' margin under default cleaning, float32 precision and mean-imputed zero volumes.

    This shows which labels are sensitive to those two settings. A margin is null if its variant yields no features.
    """
    tables = Warehouse(spark, where)
    variants = {
        "margin": SCREENED,
        "float32_margin": replace(SCREENED, float32=True),
        "mean_filled_margin": replace(SCREENED, zero_volume="mean"),
    }

    def compute_variant_features(candles: DataFrame) -> DataFrame:
        features_by_variant = {
            name: summarize(clean_returns(candles, profile))
            for name, profile in variants.items()
        }
        return reduce(
            DataFrame.union,
            (
                features.withColumn("variant", lit(name))
                for name, features in features_by_variant.items()
            ),
        )

    scored = score(
        transform_by_profile(tables.writes(), SCREENED, compute_variant_features),
        load_model(tables, model_name),
    )
    margins = (
        f"max(margin) FILTER (WHERE variant = '{name}') AS {name}" for name in variants
    )
    label_changes = f"sum(pumped) NOT IN (0, {len(variants)}) AS label_changes"
    return scored.groupBy(*SERIES_KEY).agg(*map(expr, (*margins, label_changes)))


def alert_backtest(
    spark: SparkSession, where: LocationsLike, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Backtest full detection on the trailing week at each midnight, to show when each symbol would have been flagged."""
    tables = Warehouse(spark, where)
    return alerts.summarize_flagged_spans(
        filter_flagged(
            compute_rolling_week_features(tables.writes()),
            load_model(tables, model_name),
        )
    )


def near_miss_watchlist(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = CURRENT_MODEL,
    size: int = 20,
) -> DataFrame:
    """Return the ``size`` never-alerted series per exchange that came closest to being flagged."""
    tables = Warehouse(spark, where)
    scored = score(
        series_features(tables.writes(), FULL), load_model(tables, model_name)
    )
    unflagged = alerts.filter_never_alerted(
        scored.filter("margin <= 0"), tables.alerts()
    )
    near_misses = top_n_per_group(
        unflagged, ["exchange"], [desc("margin"), "symbol"], size, "watch_rank"
    )
    return near_misses.select("exchange", "watch_rank", "symbol", "margin")


def load_model(tables: Warehouse, name: str) -> TreeModel:
    """Load a model from the model table. Raises ``ModelError`` if it is missing or references unknown features."""
    return load_models(tables.input(layouts.MODEL_TREES), [name])[0]


def record_alerts(
    tables: Warehouse, candidate_alerts: DataFrame, profile: Profile
) -> DataFrame:
    """Append and return the candidate alerts for symbols with no prior alert. ``profile`` sets the stored origin."""
    alert_table = tables.appended(layouts.ALERTS)
    new_alerts = checkpoint(
        alerts.filter_never_alerted(candidate_alerts, tables.alerts())
    )
    if not (alert_table.exists() and new_alerts.isEmpty()):
        alert_table.append(
            to_alert_rows(new_alerts, "screened" if profile.screen else "full")
        )
    return new_alerts


def _detect_and_record(
    tables: Warehouse,
    model_name: str,
    profile: Profile,
    run_time: datetime | None,
    hours: int | None = None,
) -> DataFrame:
    return record_alerts(
        tables, _find_alerts(tables, model_name, profile, run_time, hours), profile
    )


def _find_alerts(
    tables: Warehouse,
    model_name: str,
    profile: Profile,
    run_time: datetime | None = None,
    hours: int | None = None,
) -> DataFrame:
    """Return a candidate alert for every flagged symbol, including previously alerted ones."""
    model, (features, as_of) = run_concurrently(
        tables.spark,
        lambda: load_model(tables, model_name),
        lambda: _compute_features_as_of(tables, profile, run_time, hours),
    )
    return alerts.to_alerts(
        filter_flagged(features, model), as_of, profile.preference
    ).drop("probability")


def _compute_features_as_of(
    tables: Warehouse,
    profile: Profile,
    run_time: datetime | None,
    hours: int | None = None,
) -> tuple[DataFrame, datetime]:
    """Return the features and the effective run time, using all candles up to that time or only the last ``hours``."""
    if hours:
        run_time = run_time or (
            get_time_range(tables.store).last
            if profile.as_stored
            else tables.latest_time()
        )
    since = run_time - timedelta(hours=hours) if hours else None
    writes = tables.store if profile.as_stored else tables.writes(since, run_time)
    if run_time:
        writes = filter_trailing_window(writes, run_time, hours)
    if profile.screen:
        symbol_summary = collect_symbol_summary(writes, profile)
        return (
            series_features(writes, profile, census=symbol_summary),
            run_time or symbol_summary.last,
        )
    features, as_of = run_concurrently(
        tables.spark,
        lambda: series_features(writes, profile),
        lambda: run_time or get_time_range(writes).last,
    )
    return features, as_of


def _with_alert_status_and_margin(
    tables: Warehouse, outcomes: DataFrame, model: TreeModel
) -> DataFrame:
    """Add ``already_alerted`` to the screening outcomes, and ``margin`` for series that can be scored."""
    margin = when(isnull("outcome"), model.margin())
    return alerts.with_alert_status(
        outcomes.withColumn("margin", margin).drop(*FEATURE_COLUMNS), tables.alerts()
    )


def _score_and_record_alerts(
    tables: Warehouse,
    outcomes: DataFrame,
    model: TreeModel,
    profile: Profile,
    run_time: datetime | None,
) -> DataFrame:
    """Score screening outcomes and record new alerts. Return all rows, with ``detected_at`` set only on new alerts."""
    run_hour = floor_hour(timestamp_literal(run_time or tables.latest_time()))
    detected_at = when(expr("margin > 0 AND NOT already_alerted"), run_hour)
    scored = checkpoint(
        _with_alert_status_and_margin(tables, outcomes, model).withColumn(
            "detected_at", detected_at
        )
    )
    record_alerts(tables, scored.filter("detected_at IS NOT NULL"), profile)
    return scored


def _find_with_both_profiles(tables: Warehouse, model_name: str) -> list[DataFrame]:
    detection_jobs = (
        partial(_find_alerts, tables, model_name, profile)
        for profile in (SCREENED, FULL)
    )
    return run_concurrently(tables.spark, *detection_jobs)
