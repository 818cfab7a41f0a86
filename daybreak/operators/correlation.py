"""Exact pairwise correlation of all symbols' daily series, without materializing a row per pair.

Symbols are hashed into blocks of bounded size. Each task takes a tile (a pair of blocks), computes its correlations
with a few matrix products, and emits only a few rows per symbol: its top peers or its connected component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from daybreak.operators.components import connected_components
from daybreak.operators.partitioning import (
    top_n_per_group,
    repartition_for_compute,
    with_group_aggregates,
)
from daybreak.operators.series import SYMBOL_KEYS
from daybreak.sources.storage import materialize

SYMBOLS_PER_BLOCK = 1000


@dataclass(frozen=True)
class Tile:
    """Correlations and common-day counts of `symbols` (rows) with `peers` (columns), each in code-point order.

    Ineligible pairs have a correlation of -inf.
    """

    symbols: np.ndarray
    peers: np.ndarray
    correlation: np.ndarray
    n_common: np.ndarray
    is_one_block: bool

    def sides(self) -> Iterator["Tile"]:
        """Yield this tile and, if it spans two different blocks, its transpose."""
        yield self
        if not self.is_one_block:
            yield Tile(
                self.peers, self.symbols, self.correlation.T, self.n_common.T, False
            )


def find_nearest_peers(
    daily: DataFrame,
    value_col: str,
    n_peers: int = 3,
    min_days: int = 20,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's most correlated peers over their common dates, skipping pairs where either is constant."""

    def find_tile_peers(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(
            [
                _top_peers_in_tile(tile, n_peers)
                for tile in _correlate_tile(pdf, min_days).sides()
            ]
        )

    candidates = _group_by_tile(daily, value_col, min_days, block_size).applyInPandas(
        find_tile_peers,
        "symbol string, peer string, n_common long, correlation double, rounded double",
    )
    top_peers = top_n_per_group(
        candidates, SYMBOL_KEYS, [F.desc("rounded"), "peer"], n_peers, rank="place"
    )
    return top_peers.select("symbol", "place", "peer", "n_common", "correlation")


def find_correlated_groups(
    daily: DataFrame,
    value_col: str,
    threshold: float = 0.6,
    min_days: int = 30,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group symbols into components connected by correlations >= `threshold`, each labelled by its smallest symbol."""

    def find_tile_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        return _find_tile_components(_correlate_tile(pdf, min_days), threshold)

    tile_groups = _group_by_tile(daily, value_col, 0, block_size).applyInPandas(
        find_tile_groups, "symbol string, first_symbol string, n_links long"
    )
    tile_groups = materialize(tile_groups, "tile-groups")
    roots = connected_components(
        tile_groups, "symbol", "first_symbol"
    ).withColumnRenamed("node", "symbol")
    members = (
        tile_groups.groupBy("symbol")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
    )
    with_sizes = with_group_aggregates(
        members, ["group_symbol"], "symbol", F.count("*").alias("group_size")
    )
    return with_sizes.select("symbol", "group_symbol", "group_size", "n_links")


def _group_by_tile(
    daily: DataFrame, value_col: str, min_days: int, block_size: int
) -> GroupedData:
    """Pack each symbol's series into one row, replicate it to every tile that includes its block, and group by tile."""
    point = F.when(
        F.col(value_col).isNotNull(),
        F.struct(F.unix_date("date").alias("day"), F.col(value_col).alias("value")),
    )
    packed = (
        daily.groupBy("symbol")
        .agg(F.collect_list(point).alias("points"))
        .where(F.size("points") >= min_days)
    )
    series = materialize(
        packed.select("symbol", "points.day", "points.value"), "daily-series"
    )
    n_blocks = max(1, math.ceil(series.count() / block_size))
    replicated = (
        series.withColumn("block", F.pmod(F.xxhash64("symbol"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumns(
            {
                "row_block": F.least("block", "other"),
                "column_block": F.greatest("block", "other"),
            }
        )
    )
    return repartition_for_compute(replicated, "row_block", "column_block").groupBy(
        "row_block", "column_block"
    )


def _correlate_tile(pdf: pd.DataFrame, min_days: int) -> Tile:
    pdf = pdf.sort_values("symbol")
    days, day_index = np.unique(
        np.concatenate(pdf["day"].to_numpy()), return_inverse=True
    )
    symbol_index = np.repeat(np.arange(len(pdf)), pdf["day"].map(len))
    matrix = np.full((len(pdf), len(days)), np.nan)
    matrix[symbol_index, day_index] = np.concatenate(pdf["value"].to_numpy())

    row_mask, column_mask = (
        (pdf["block"] == pdf[block_col]).to_numpy()
        for block_col in ("row_block", "column_block")
    )
    correlation, n_common = pairwise_correlation(
        matrix[row_mask], matrix[column_mask], min_days
    )
    is_one_block = bool((row_mask & column_mask).any())
    if is_one_block:
        np.fill_diagonal(correlation, -np.inf)
    symbols = pdf["symbol"].to_numpy()
    return Tile(
        symbols[row_mask], symbols[column_mask], correlation, n_common, is_one_block
    )


def pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Pearson correlation and observation count for all row pairs, using columns where neither is NaN."""
    left_mask, right_mask = (np.isfinite(side).astype(float) for side in (left, right))
    n_common = left_mask @ right_mask.T
    n = np.maximum(n_common, 1)
    x, sum_x, sq_dev_x, varies_x, unstable_x = _moments_on_common_days(
        left, right_mask, n
    )
    y, sum_y, sq_dev_y, varies_y, unstable_y = (
        part.T for part in _moments_on_common_days(right, left_mask, n.T)
    )

    is_eligible = (n_common >= min_days) & varies_x & varies_y
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (x @ y - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
    for row, column in np.argwhere(is_eligible & (unstable_x | unstable_y)):
        common_mask = np.isfinite(left[row] + right[column])
        correlation[row, column] = np.corrcoef(
            left[row, common_mask], right[column, common_mask]
        )[0, 1]
    return np.where(is_eligible, np.clip(correlation, -1, 1), -np.inf), n_common.astype(
        np.int64
    )


def _moments_on_common_days(
    values: np.ndarray, other_mask: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return centred values and, per pair, their sum, sum of squared deviations, and variation and precision-loss flags.

    Variation is tested on the ranks of the values: sums of small integers are exact, so rounding error never makes a
    constant series appear to vary.
    """
    pdf = pd.DataFrame(values)
    centred = pdf.sub(pdf.median(axis=1), axis=0).fillna(0.0).to_numpy()
    sums = centred @ other_mask.T
    sum_squares = centred**2 @ other_mask.T
    sq_dev = sum_squares - sums**2 / n
    ranks = pdf.rank(axis=1, method="dense").fillna(0.0).to_numpy()
    varies = ranks**2 @ other_mask.T - (ranks @ other_mask.T) ** 2 / n > 0.25
    return centred, sums, sq_dev, varies, sq_dev < 1e-5 * sum_squares


def _top_peers_in_tile(tile: Tile, n_peers: int) -> pd.DataFrame:
    rounded = np.round(tile.correlation, 9)
    top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :n_peers]
    rows, ranks = np.nonzero(
        np.isfinite(np.take_along_axis(rounded, top_indices, axis=1))
    )
    columns = top_indices[rows, ranks]
    return pd.DataFrame(
        {
            "symbol": tile.symbols[rows],
            "peer": tile.peers[columns],
            "n_common": tile.n_common[rows, columns],
            "correlation": tile.correlation[rows, columns],
            "rounded": rounded[rows, columns],
        }
    )


def _find_tile_components(tile: Tile, threshold: float) -> pd.DataFrame:
    """Return each symbol's degree and component root within the tile: one edge per symbol, however dense the graph."""
    has_edge = tile.correlation >= threshold
    symbols = np.union1d(tile.symbols, tile.peers)
    rows = np.searchsorted(symbols, tile.symbols)
    columns = np.searchsorted(symbols, tile.peers)
    adjacency = np.zeros((len(symbols), len(symbols)), dtype=bool)
    adjacency[np.ix_(rows, columns)] = has_edge
    adjacency |= adjacency.T

    roots = np.full(len(symbols), -1)
    for start in range(len(symbols)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    components = pd.DataFrame(
        {
            "symbol": symbols,
            "first_symbol": symbols[roots],
            "n_links": adjacency.sum(axis=1),
        }
    )
    # Isolated symbols are emitted only by their own block's diagonal tile.
    return components if tile.is_one_block else components[components["n_links"] > 0]
