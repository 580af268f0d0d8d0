"""Team formation and nearest-neighbour features for player tracking data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns, named
from foldwright.functions.motion import Vector2D, position_vector
from foldwright.functions.text import null_to_empty
from foldwright.operators.cleaning import fill_constant
from foldwright.operators.sequences import group_transform
from foldwright.operators.spatial import neighbors

FORMATION_COLUMNS = (
    "centroid_x",
    "centroid_y",
    "spread_x",
    "spread_y",
    "compactness",
    "team_length",
    "team_width",
    "rel_x",
    "rel_y",
    "centroid_dist",
    "bearing_sin",
    "bearing_cos",
)


def formation(
    players: DataFrame,
    frame_keys: Sequence[str],
    side_col: str,
    target: Vector2D,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``FORMATION_COLUMNS``: per-frame team shape and each player's position relative to the team centroid.

    Players with a null side belong to no team. ``prepare`` is forwarded to :func:`group_transform`.
    """
    position = position_vector("x", "y")
    member_position = Vector2D(
        *(F.when(column(side_col).isNotNull(), coordinate) for coordinate in position)
    )
    statistics = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    team_aggregates = {
        f"_{name}_{axis}": statistic(value)
        for axis, value in member_position._asdict().items()
        for name, statistic in statistics.items()
    }
    centroid = Vector2D(F.col("_mean_x"), F.col("_mean_y"))
    spread = Vector2D(*(F.coalesce(f"_std_{axis}", F.lit(0.0)) for axis in "xy"))
    extent = Vector2D(
        *(
            F.coalesce(F.col(f"_max_{axis}") - F.col(f"_min_{axis}"), F.lit(0.0))
            for axis in "xy"
        )
    )
    offset = position.minus(centroid)
    bearing = target.minus(centroid).angle()
    features = (
        *centroid,
        *spread,
        spread.x * spread.y,
        *extent,
        *offset,
        offset.length(),
        F.sin(bearing),
        F.cos(bearing),
    )
    with_team_stats = group_transform(
        players, [*frame_keys, side_col], team_aggregates, prepare
    )
    return with_team_stats.withColumns(
        dict(zip(FORMATION_COLUMNS, features, strict=True))
    ).drop(*team_aggregates)


def neighbor_features(
    query_players: DataFrame,
    players: DataFrame,
    frame_keys: Sequence[str],
    player_id: str,
    side_col: str,
    k: int = 8,
    radius: float = 35.0,
    decay: float = 8.0,
) -> DataFrame:
    """Aggregate the ``k`` nearest neighbours of each query player, separately for allies and opponents.

    Both DataFrames must have ``x``, ``y``, ``vx`` and ``vy``. Relative positions and velocities are summed with
    weights ``exp(-distance / decay)``, normalised to sum to 1 over all of a player's neighbours. Missing distances
    default to ``radius`` and other missing values to 0. Returns the frame keys, the player ID and the features.
    """
    keys = [*frame_keys, player_id]
    state_cols = ("x", "y", "vx", "vy")
    required_cols = columns([*keys, side_col, *state_cols])
    neighbors_df = neighbors(
        query_players.select(*required_cols),
        players.select(*required_cols),
        frame_keys,
        player_id,
        k,
        radius,
    )
    neighbor = F.col("neighbor")
    distance = F.col("distance")
    weight = F.exp(-distance / decay)
    is_ally = null_to_empty(neighbor[side_col]) == null_to_empty(side_col)
    groups = {"ally": is_ally, "opp": ~is_ally}

    features: dict[str, Column] = {
        f"{group}_count": F.count_if(in_group).cast("int")
        for group, in_group in groups.items()
    }
    defaults: dict[str, float] = dict.fromkeys(features, 0)
    for group, in_group in groups.items():
        offsets = {
            f"{group}_d{name}": F.sum(
                F.when(in_group, weight * (neighbor[name] - column(name)))
            )
            / F.sum(weight)
            for name in state_cols
        }
        group_distance = F.when(in_group, distance)
        distances = {
            f"{group}_min_dist": F.min(group_distance),
            f"{group}_mean_dist": F.avg(group_distance),
        }
        features |= offsets | distances
        defaults |= dict.fromkeys(offsets, 0.0) | dict.fromkeys(distances, radius)
    nearest_distances = {
        f"d{rank}": F.max(F.when(F.col("neighbor_rank") == rank, distance))
        for rank in (1, 2, 3)
    }
    aggregated_df = neighbors_df.groupBy(*columns(keys)).agg(
        *named(features | nearest_distances)
    )
    joined_df = query_players.select(*columns(keys)).join(aggregated_df, keys, "left")
    return fill_constant(joined_df, defaults | dict.fromkeys(nearest_distances, radius))
