"""Reusable DataFrame operators: joins, ranking, periods and checkpoints."""

from ledgerlens.operators.joins import DIMENSION_ROWS, broadcast_if_small
from ledgerlens.operators.lineage import checkpoint_dir, reliable_checkpoint
from ledgerlens.operators.periods import (
    consecutive_month_counts,
    fill_hours,
    hour_index,
    with_previous,
)
from ledgerlens.operators.ranking import (
    ascending,
    descending,
    first_per_group,
    first_rows,
    leading_tile_rows,
    leading_tiles,
    tile_rows,
    top_rows,
)

__all__ = [
    "DIMENSION_ROWS",
    "ascending",
    "broadcast_if_small",
    "checkpoint_dir",
    "consecutive_month_counts",
    "descending",
    "fill_hours",
    "first_per_group",
    "first_rows",
    "hour_index",
    "leading_tile_rows",
    "leading_tiles",
    "reliable_checkpoint",
    "tile_rows",
    "top_rows",
    "with_previous",
]
