"""Tests for blockwise correlation and connected components against pairwise reference results."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pytest import approx

from daybreak import run_backtest
from daybreak.operators.components import connected_components
from daybreak.operators.correlation import (
    find_correlated_groups,
    find_nearest_peers,
    pairwise_correlation,
)
from daybreak.queries.performance_sql import PNL_CORRELATION_PEERS
from daybreak.queries.research_sql import COMOVING_SYMBOL_GROUPS
from daybreak.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql

SERIES_ARRAYS = arrays(
    float,
    (4, 9),
    elements=st.sampled_from(
        [np.nan, np.nan, 0.0, 0.1, 0.1, 0.3, -2.0, 1e6, 1e6 + 0.01]
    ),
)


@pytest.fixture(scope="module")
def run(spark, awkward_dir):
    return run_backtest(read_table(spark, awkward_dir, "minute_bars"))


@given(SERIES_ARRAYS, SERIES_ARRAYS)
@settings(deadline=None, database=None, derandomize=True)
def test_pairwise_correlation_uses_only_overlapping_days(left, right):
    correlation, n_common = pairwise_correlation(left, right, min_days=3)
    for row, column in np.ndindex(4, 4):
        overlap_mask = np.isfinite(left[row] + right[column])
        x = left[row, overlap_mask]
        y = right[column, overlap_mask]
        is_valid_pair = len(x) >= 3 and len(set(x)) > 1 and len(set(y)) > 1
        assert n_common[row, column] == len(x)
        assert correlation[row, column] == approx(
            np.corrcoef(x, y)[0, 1] if is_valid_pair else -np.inf, abs=1e-10
        )


def test_nearest_peers_are_independent_of_block_size(run, awkward_dir):
    assert_same_rows(
        find_nearest_peers(run.daily, "daily_pnl", block_size=2),
        run_sql(PNL_CORRELATION_PEERS, awkward_dir),
    )


def test_correlated_groups_are_independent_of_block_size(run, awkward_dir):
    expected = run_sql(COMOVING_SYMBOL_GROUPS, awkward_dir)
    assert max(expected["group_size"].to_pylist()) > 2
    assert_same_rows(
        find_correlated_groups(run.days, "session_ret", block_size=2), expected
    )


def test_connected_components_map_long_chains_to_minimum_node(spark):
    nodes = random.Random(2).sample(range(150), 150)
    chains = [nodes[:100], nodes[100:148], nodes[148:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(999, 999)]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "a int, b int"), "a", "b"
        ).collect()
    )
    assert roots == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
