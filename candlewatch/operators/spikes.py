"""Detect spikes (wide-range, liquid candles) and group them across symbols and over time."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, min_by, struct, unix_micros

from candlewatch.config import CANDLE_KEY, EXCHANGES, Profile
from candlewatch.functions.market import exchange_rank, is_spike, on_exchanges
from candlewatch.functions.times import HOUR, elapsed_micros
from candlewatch.operators.components import connected_components
from candlewatch.operators.history import deduplicate_writes
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.operators.skew import split_hot
from candlewatch.operators.windows import with_salted_aggregates
from candlewatch.session import checkpoint, materialize


def find_spike_keys(writes: DataFrame, profile: Profile) -> DataFrame:
    """Return the exchange, symbol and timestamp of each deduplicated spike candle on the profile's exchanges."""
    labeled = writes.filter(on_exchanges(profile.exchanges))
    labeled = labeled.select(
        *CANDLE_KEY, "candle_id", is_spike(profile).alias("is_spike")
    )
    candidate_keys = checkpoint_with_size(
        labeled.filter("is_spike").select(*CANDLE_KEY).distinct()
    )
    return checkpoint(
        deduplicate_writes(candidate_keys.narrow(labeled, *CANDLE_KEY))
        .filter("is_spike")
        .select(*CANDLE_KEY)
    )


def groups(spikes: DataFrame, exchanges: Sequence[str] = EXCHANGES) -> DataFrame:
    """Group symbols into connected components, linking those that spike on the same exchange in the same hour."""
    # Nodes are (exchange, hour) slots, so the node count is independent of the number of symbols. Linking
    # each of a symbol's slots to its first slot gives the same components as linking all pairs.
    slots = spikes.select(
        "symbol",
        (unix_micros("ts") * len(exchanges) + exchange_rank(exchanges)).alias("slot"),
    )
    edges = with_salted_aggregates(
        slots, ["symbol"], {"first_slot": F.min("slot")}, "slot"
    )
    components = checkpoint_with_size(
        connected_components(edges.selectExpr("first_slot AS a", "slot AS b"))
    )
    symbols = slots.groupBy("symbol").agg(
        expr("count(*) AS n_spikes"), expr("min(slot) AS node")
    )
    symbol_components = symbols.join(components.join_side(), "node", "left")
    # An isolated node has no component, so it forms its own group.
    members = symbol_components.selectExpr(
        "symbol",
        "n_spikes",
        "struct(component, if(component IS NULL, node, 0)) AS group",
    )
    aggregates = {"group_symbol": F.min("symbol"), "group_size": F.count("*")}
    return with_salted_aggregates(members, ["group"], aggregates, "symbol").drop(
        "group"
    )


def group_into_episodes(
    spikes: DataFrame, hours: int, exchanges: Sequence[str] = EXCHANGES
) -> DataFrame:
    """Group each symbol's spikes into episodes and return one row per episode.

    An episode starts at the earliest unassigned spike and includes all spikes less than ``hours`` after it.
    """
    if hours < 1:
        raise ValueError("an episode lasts at least one hour")
    regular_spikes, hot_spikes = split_hot(spikes)
    numbered = _assign_episodes_single_pass(regular_spikes, hours)
    if hot_spikes is not None:
        numbered = numbered.unionByName(_assign_episodes_iteratively(hot_spikes, hours))
    return numbered.groupBy("symbol", "episode_no").agg(
        min_by("exchange", struct("ts", exchange_rank(exchanges))).alias("exchange"),
        expr("min(ts) AS started_at"),
        expr("max(ts) AS last_spike_at"),
        expr("count(*) AS n_spikes"),
    )


def _assign_episodes_single_pass(spikes: DataFrame, hours: int) -> DataFrame:
    """Assign episode numbers in a single pass, for symbols whose spike timestamps fit in one task."""
    spike_times = spikes.groupBy("symbol").agg(
        expr("sort_array(collect_set(unix_micros(ts))) AS times")
    )
    merge_expr = f"if(time - element_at(starts, -1) < {hours * HOUR}, starts, concat(starts, array(time)))"
    episode_starts = spike_times.selectExpr(
        "symbol",
        f"aggregate(times, slice(times, 1, 1), (starts, time) -> {merge_expr}) AS starts",
    )
    episode_no = "size(filter(starts, start -> start <= unix_micros(ts))) AS episode_no"
    return spikes.join(episode_starts, "symbol").selectExpr(*CANDLE_KEY, episode_no)


def _assign_episodes_iteratively(spikes: DataFrame, hours: int) -> DataFrame:
    """Assign episode numbers for hot symbols, one episode per iteration, so no task processes a whole symbol."""
    in_episode = elapsed_micros("start", "ts") < hours * HOUR
    episode_dfs = []
    for episode_no in count(1):
        # Safe to broadcast: one row per hot symbol, and at most two hot symbols per shuffle partition.
        episode_starts = broadcast(
            spikes.groupBy("symbol").agg(expr("min(ts) AS start"))
        )
        spikes_with_start = materialize(spikes.join(episode_starts, "symbol"))
        episode_dfs.append(
            spikes_with_start.filter(in_episode).selectExpr(
                *CANDLE_KEY, f"{episode_no} AS episode_no"
            )
        )
        spikes = spikes_with_start.filter(~in_episode).drop("start")
        if spikes.isEmpty():
            return reduce(DataFrame.unionByName, episode_dfs)
