"""Anomaly detection that scores trips by their deviation from similar trips.

Fixed thresholds only catch extreme values. A 60-dollar fare, a two-hour duration or a twenty-mile distance is
plausible on its own, but not for a one-mile trip or a trip between neighbouring zones.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    percentile,
    rint,
    sqrt,
    struct,
    when,
    xxhash64,
)

from meterhouse.functions.columns import all_not_null, signed_log
from meterhouse.operators.joins import join_dimension
from meterhouse.schemas import BATCH_SCHEMA, ROUTE_KEY, TRIP_KEY
from meterhouse.sources.scratch import materialize


class AnomalySignal(NamedTuple):
    """A trip measure and the SQL grouping expressions that define its peer group.

    The most extreme outliers have no peers, so they fall back to a global baseline of the `citywide` measure.
    """

    measure: str
    peers: tuple[str, ...]
    citywide: str = "double(NULL)"

    def peer_group(self) -> Column:
        group_keys = [expr(key_sql) for key_sql in self.peers]
        return when(all_not_null(group_keys), xxhash64(*group_keys))


# Measures are compared on a log scale, so twice the typical value is equally anomalous for short and long trips.
LOG_MEASURES = {
    "log_fare": "fare_amount",
    "log_total": "total_amount",
    "log_miles": "trip_distance",
    "log_minutes": "trip_duration_minutes",
}
_LIKE_DISTANCE = "floor(log_miles * 6)"
_LIKE_FARE = "floor(log_fare * 6)"

ANOMALY_SIGNALS = {
    "fare_for_distance": AnomalySignal(
        "log_fare", ("coalesce(ratecodeid, -1)", _LIKE_DISTANCE), "log_fare - log_miles"
    ),
    "time_for_distance": AnomalySignal(
        "log_minutes", (_LIKE_DISTANCE,), "log_minutes - log_miles"
    ),
    "distance_for_route": AnomalySignal("log_miles", ROUTE_KEY, "log_miles"),
    "distance_for_fare": AnomalySignal("log_miles", (_LIKE_FARE,)),
    "total_for_fare": AnomalySignal("log_total", (_LIKE_FARE,), "log_total - log_fare"),
}

# Trips scoring at or above this threshold are flagged as anomalies.
ANOMALY_SCORE_THRESHOLD = 8.0
# Minimum number of trips a peer group needs for a reliable baseline.
MIN_PEER_GROUP_SIZE = 10

# Values are binned in one-percent steps to bound the number of distinct values per peer group.
_BINS_PER_UNIT = 100
# The interquartile range of a normal distribution in standard deviations, and a lower bound on the spread, which
# prevents a flat tariff from giving every other fare an infinite score.
_IQR_TO_STDDEV_RATIO = 1.349
_MIN_SPREAD = 0.1


def fit_peer_baselines(trips: DataFrame) -> DataFrame:
    """Compute the median (`usual`) and `spread` of the measure for each signal and peer group.

    Both are derived from quartiles, so they are robust to outliers. Citywide baselines have a null peer group.
    """
    observations = [
        struct(
            lit(signal_index).alias("number"),
            peer_group.cast("bigint").alias("peer_group"),
            rint(value * _BINS_PER_UNIT).alias("step"),
        )
        for signal_index, signal in enumerate(ANOMALY_SIGNALS.values())
        for peer_group, value in (
            (
                signal.peer_group(),
                when(signal.peer_group().isNotNull(), col(signal.measure)),
            ),
            (lit(None), expr(signal.citywide)),
        )
    ]
    quartiles = percentile(
        col("step") / _BINS_PER_UNIT, [0.25, 0.5, 0.75], col("count")
    )
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_TO_STDDEV_RATIO, lit(_MIN_SPREAD)
    )
    return (
        _with_log_measures(trips)
        .select(inline(array(*observations)))
        .dropna(subset="step")
        .groupBy("number", "peer_group", "step")
        .count()
        .groupBy(
            get(lit(list(ANOMALY_SIGNALS)), "number").alias("signal"), "peer_group"
        )
        .agg(
            F.sum("count").alias("peers"),
            quartiles[1].alias("usual"),
            spread.alias("spread"),
        )
        .where((col("peers") >= MIN_PEER_GROUP_SIZE) | isnull("peer_group"))
    )


def score_trips(trips: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Return each trip's key columns with its `anomaly_score` and top contributing signal.

    The score is the L2 norm of the trip's robust z-scores against its peer groups, or against the citywide baseline
    where a group is too small. Null signals contribute zero. Baselines are fitted on `trips` unless provided.
    """
    baselines = (
        materialize(fit_peer_baselines(trips)) if baselines is None else baselines
    )
    city_baselines = {
        row.signal: (row.usual, row.spread)
        for row in baselines.where("peer_group IS NULL").collect()
    }
    # Evaluating expressions between the joins would make the stage's generated code too large for the JVM to compile.
    peer_groups = {
        f"{name}_peers": signal.peer_group() for name, signal in ANOMALY_SIGNALS.items()
    }
    enriched = _with_log_measures(trips).withColumns(peer_groups)
    z_scores = {}
    for name, signal in ANOMALY_SIGNALS.items():
        median_col = f"{name}_usual"
        spread_col = f"{name}_spread"
        signal_baselines = baselines.where(col("signal") == name)
        enriched = join_dimension(
            enriched,
            f"{name}_peers",
            signal_baselines,
            "peer_group",
            **{median_col: "usual", spread_col: "spread"},
        )
        city_median, city_spread = city_baselines.get(name, (None, None))
        city_z_score = (expr(signal.citywide) - lit(city_median)) / lit(city_spread)
        peer_z_score = (col(signal.measure) - col(median_col)) / col(spread_col)
        z_scores[name] = F.abs(coalesce(peer_z_score, city_z_score, lit(0.0)))

    score = sqrt(sum(col(name) * col(name) for name in ANOMALY_SIGNALS))
    max_z_score = greatest(*ANOMALY_SIGNALS)
    main_signal = get(
        lit(list(ANOMALY_SIGNALS)),
        array_position(array(*ANOMALY_SIGNALS), max_z_score).cast("int") - 1,
    )
    return enriched.withColumns(z_scores).select(
        *BATCH_SCHEMA,
        *TRIP_KEY,
        "trip_duration_minutes",
        "total_amount",
        "is_suspicious",
        score.alias("anomaly_score"),
        (score >= ANOMALY_SCORE_THRESHOLD).alias("is_anomaly"),
        when(max_z_score > 0, main_signal).alias("main_signal"),
    )


def _with_log_measures(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: signed_log(column) for name, column in LOG_MEASURES.items()}
    )
