"""Tests for table storage: lossless round trips, overwrites and crash recovery."""

import shutil
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from daybreak.jobs import market_data
from daybreak.jobs.incremental import IncrementalBacktest
from daybreak.operators.bars import filter_bar_range
from daybreak.queries import backtests_sql, market_data_sql
from daybreak.sources import csv_snapshots, schemas, storage
from daybreak.sources.csv_tables import save_csv
from daybreak.sources.dated_table import DatePartitionedTable
from daybreak.sources.tables import read_table
from daybreak.strategy import TRADABLE
from tests.awkward_market import EDGE_CASE_SYMBOLS, MICROSECOND, at
from tests.comparison import assert_same_rows, run_sql


def crash(*_, **__):
    raise OSError("simulated crash")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic symbols that a naive CSV writer or reader would corrupt.
    symbols = [
        *EDGE_CASE_SYMBOLS,
        "A\r\nB",
        "A\rB",
        "\\",
        '"',
        '""',
        'A\\"',
        "null",
        "NaN",
        "symbol",
        "\t",
        "\ufeffA",
        "007",
    ]
    values = (0.1 + 0.2, 1e-320, 1.7976931348623157e308, None, 0.0, 2**63 - 1, 2e23)
    rows = [
        (symbol, at(date(1969, 12, 31), "23:59:59.000001"), *values)
        for symbol in symbols
    ]
    bars = storage.create_literal_df(
        spark, [*rows, ("", at(date(2025, 11, 2), "06:30"), *[None] * 7)], schemas.BARS
    )
    assert_same_rows(save_csv(bars, f"{tmp_path}/bars"), bars)


def test_snapshot_overwrites_previous_export_and_can_be_imported(
    spark, sample_dir, tmp_path
):
    bars = read_table(spark, sample_dir, "minute_bars")
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    market_data.export_snapshot(bars, str(tmp_path), datetime(2025, 6, 1))
    market_data.export_snapshot(
        bars, str(tmp_path), datetime.fromisoformat("2026-04-10 12:20-04:00")
    )
    imported = market_data.import_csv(f"{tmp_path}/bar_history", str(tmp_path))
    assert_same_rows(
        imported.table, run_sql(market_data_sql.HISTORY_SNAPSHOT_EXPORT, sample_dir)
    )
    assert (
        imported.reports["rejected_lines"].isEmpty()
        and imported.reports["skipped_files"].isEmpty()
    )
    assert unrelated_file.read_text() == "kept"


def test_snapshot_symbols_are_reimported_or_reported_as_quoted(spark, tmp_path):
    # Synthetic symbols; the last one embeds a complete CSV record for another symbol.
    unquoted = ["AAA", 'D"E', 'A"', "#A", "\tA", "A\\", "null", *EDGE_CASE_SYMBOLS[3:7]]
    quoted = [
        "",
        " AAA",
        "AAA ",
        "B,C",
        '"AAA"',
        "X\nA",
        "X\rA",
        "\nAAA,2026-01-05 14:00:00,9,9,9,9,9,9,9\n",
    ]
    symbols = [*unquoted, *quoted]
    timestamp = at(date(2026, 1, 5), "14:00")
    rows = [
        (symbol, timestamp, 1.0, None, 1.0, i + 1.5, None, None, 1.0)
        for i, symbol in enumerate(symbols)
    ]
    bars = storage.create_literal_df(spark, rows, schemas.BARS)
    exported = market_data.export_snapshot(bars, str(tmp_path), datetime(2026, 2, 1))
    assert_same_rows(exported.table, bars)
    assert sorted(
        row.symbol for row in exported.reports["bar_history_quoted_symbols"].collect()
    ) == sorted(quoted)
    imported = market_data.import_csv(f"{tmp_path}/bar_history", str(tmp_path))
    assert_same_rows(imported.table, bars.filter(bars.symbol.isin(unquoted)))


@pytest.mark.parametrize(
    ("symbols", "n_rows", "quoted"),
    [
        ([], 0, {}),
        ([None], 0, {}),
        (["A", None], 7, {}),
        (["B,C"], 7, {"B,C": 7}),
        (["A", "", None], 14, {"": 7}),
    ],
)
def test_only_first_bars_report_rescans_full_snapshot(
    spark, tmp_path, monkeypatch, symbols, n_rows, quoted
):
    # Synthetic bars: seven per symbol plus one with a null timestamp, all duplicated.
    timestamps = [None, *(at(date(2026, 1, 5), f"14:0{minute}") for minute in range(7))]
    rows = [
        (symbol, timestamp, 1.0, *[None] * 6)
        for symbol in symbols
        for timestamp in timestamps
    ] * 2
    bars = storage.save_parquet(
        spark.createDataFrame(rows, schemas.BARS).coalesce(1), f"{tmp_path}/archive"
    )
    input_files = {}
    save_reports = market_data.save_reports

    def save_reports_spy(output, **reports):
        input_files.update(
            {name: set(report.inputFiles()) for name, report in reports.items()}
        )
        return save_reports(output, **reports)

    monkeypatch.setattr(market_data, "save_reports", save_reports_spy)
    exported = market_data.export_snapshot(
        bars, f"{tmp_path}/saved files", datetime(2026, 2, 1)
    )
    assert (
        exported.reports["bar_history_size"].collect() == [(n_rows,)]
        and exported.table.count() == n_rows
    )
    assert dict(exported.reports["bar_history_quoted_symbols"].collect()) == quoted
    assert exported.reports["bar_history_first_bars"].count() == n_rows // 7 * 5
    assert not input_files["bar_history_size"]
    assert (
        input_files["bar_history_quoted_symbols"]
        < input_files["bar_history_first_bars"]
    )


def test_csv_import_reports_skipped_files_and_deduplicates_by_max_file_name(
    spark, tmp_path
):
    input_dir = tmp_path / "saved files"
    (input_dir / "old").mkdir(parents=True)
    symbol_by_file = {
        "bars2.csv": "A",
        "bars[3].csv": "A",
        "old/X.CSV": "B",
        "a+b.csv": "C",
        "a b.csv": "C",
        "a%41.csv": "C",
    }
    for close, (name, symbol) in enumerate(
        {**symbol_by_file, "_x.csv": "D", "old/.y.csv": "D", "notes.txt": "D"}.items(),
        1,
    ):
        (input_dir / name).write_text(
            f"symbol,timestamp,open,close\n{symbol},2026-01-05 14:00:00,1,{close}\n"
        )
    (input_dir / "void.csv").touch()
    imported = market_data.import_csv(str(input_dir), f"{tmp_path}/output")
    assert dict(imported.table.select("symbol", "close").collect()) == {
        "A": 2,
        "B": 3,
        "C": 4,
    }
    expected_skipped = {
        "_x.csv": "hidden",
        "old/.y.csv": "hidden",
        "notes.txt": "not_csv",
        "void.csv": "empty",
    }
    assert dict(imported.reports["skipped_files"].collect()) == expected_skipped


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, spark_setting):
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 3001)
    ]
    (tmp_path / "long.csv").write_text("".join(f"{line}\r\n" for line in lines))
    (tmp_path / "short.csv").write_text("only\n")
    spark_setting("spark.sql.files.maxPartitionBytes", "2000")
    actual = csv_snapshots.read_lines(spark, str(tmp_path)).collect()
    expected = [
        ("long.csv", line_no, text) for line_no, text in enumerate(lines, 1)
    ] + [("short.csv", 1, "only")]
    assert sorted(actual) == expected


def test_large_counts_and_extreme_utc_offsets_are_parsed_exactly(spark):
    raw_lines = [
        "symbol,timestamp,open,close,trade_count",
        "A,2026-01-05 23:00:00+23:00,1,1,9007199254740993",
        "B,2026-01-05 00:00:00,1,1,9223372036854775808",
        "C,0000-01-05 00:00:00,1,1,1",
    ]
    lines_df = storage.create_literal_df(
        spark,
        [("a.csv", n, text) for n, text in enumerate(raw_lines, 1)],
        schemas.CSV_LINES,
    )
    bars = (
        csv_snapshots.deduplicate_valid_bars(csv_snapshots.parse_lines(lines_df))
        .orderBy("symbol")
        .collect()
    )
    assert [(bar.symbol, bar.trade_count) for bar in bars] == [
        ("A", 2**53 + 1),
        ("B", None),
    ]
    assert bars[0].timestamp == bars[1].timestamp


def test_merge_writes_only_changed_rows_and_retry_reports_them(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    store_dir = tmp_path / "bar_store"
    responses = read_table(spark, awkward_dir, "bar_responses")
    expected = run_sql(market_data_sql.BAR_STORE_UPSERT, awkward_dir)
    change_counts = tuple(
        expected["change"].to_pylist().count(change)
        for change in ("inserted", "updated")
    )
    market_data.load_archive(read_table(spark, awkward_dir, "minute_bars"), output_dir)
    initial_files = set(store_dir.rglob("*.parquet"))

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(market_data, "save_reports", crash)
        market_data.merge_responses(responses, output_dir)
    assert sum(
        pq.read_metadata(path).num_rows
        for path in set(store_dir.rglob("*.parquet")) - initial_files
    ) == sum(change_counts)
    # Simulate a crash before this month's partition was committed.
    shutil.rmtree(store_dir / "month=2026-03-01" / "revision=1")
    retry = market_data.merge_responses(responses, output_dir)
    assert_same_rows(retry.table, expected)
    assert tuple(
        retry.reports["bar_changes"].first()
    ) == change_counts and initial_files < set(store_dir.rglob("*.parquet"))

    noop_merge = market_data.merge_responses(responses, output_dir)
    assert_same_rows(noop_merge.table.drop("change"), expected.drop("change"))
    assert tuple(noop_merge.reports["bar_changes"].first()) == (0, 0)

    january_bars = filter_bar_range(
        market_data.read_bars(spark, str(store_dir)),
        datetime(2026, 1, 5),
        datetime(2026, 1, 9),
    )
    range_sql = f"FROM ({market_data_sql.CLEAN_BARS}) WHERE timestamp BETWEEN DATE '2026-01-05' AND DATE '2026-01-09'"
    assert_same_rows(january_bars.drop("month"), run_sql(range_sql, awkward_dir))


def test_compaction_recovers_from_crash_after_partition_delete(
    spark, tmp_path, monkeypatch
):
    schema = "name string, value long, date date"
    days = [date(2026, 1, 5), date(2026, 1, 6)]
    table = DatePartitionedTable(spark, str(tmp_path), schema, ("name", "date"))
    for revision, names in enumerate(("abc", "ab", "a")):
        rows = [(name, revision, day) for name in names for day in days]
        table.upsert(storage.create_literal_df(spark, rows, schema), revision)
    expected = sorted(
        (name, value, day) for name, value in zip("abc", (2, 1, 0)) for day in days
    )
    assert sorted(table.read().collect()) == expected
    assert sorted(row.value for row in table.read(days[:1], before=2).collect()) == [
        0,
        1,
        1,
    ]

    def delete_partition_and_crash(*_):
        shutil.rmtree(tmp_path / "date=2026-01-05")
        crash()

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(
            DatePartitionedTable, "_replace_partition", delete_partition_and_crash
        )
        table.compact(until=days[1], min_revisions=2)
    table.compact(until=days[1], min_revisions=2)
    assert sorted(table.read().collect()) == expected
    assert [len(list(tmp_path.glob(f"date={day}/revision=*"))) for day in days] == [
        1,
        3,
    ]


def test_load_rejects_new_bars_for_stored_session_and_ignores_empty_marker(
    spark, awkward_dir, tmp_path
):
    bars = read_table(spark, awkward_dir, "minute_bars")
    backtest = IncrementalBacktest(spark, str(tmp_path))
    storage.write_marker(spark, f"{tmp_path}/loads/1/_finished")
    backtest.add_load(1, filter_bar_range(bars, end=datetime(2026, 3, 17, 15)))
    assert not backtest.days().isEmpty()
    with pytest.raises(ValueError, match="new bars .* on 2026-03-17"):
        backtest.add_load(2, bars)


def test_incremental_backtest_handles_interrupted_repeated_and_overlapping_loads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    bars = read_table(spark, awkward_dir, "minute_bars")
    backtest = IncrementalBacktest(spark, str(tmp_path))
    before_march, before_april = (
        filter_bar_range(bars, end=datetime(2026, month, 1) - MICROSECOND)
        for month in (3, 4)
    )
    with pytest.raises(ValueError, match="before load 1"):
        backtest.add_load(2, bars)
    backtest.add_load(1, before_march)
    with pytest.raises(ValueError, match="another strategy"):
        IncrementalBacktest(spark, str(tmp_path), TRADABLE).add_load(2, before_april)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(storage, "write_marker", crash)
        backtest.add_load(2, before_april)
    assert backtest.days().filter("load_no > 1").isEmpty()
    backtest.add_load(2, before_april)
    backtest.add_load(3, bars)
    backtest.add_load(1, bars)
    assert_same_rows(
        backtest.days(), run_sql(backtests_sql.INCREMENTAL_BACKTEST, awkward_dir)
    )


def test_work_folder_is_under_checkpoint_dir(spark):
    assert storage.work_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir", "file:")
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.work_folder(cluster_session, "test")
