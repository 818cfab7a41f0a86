"""Reconciliation and PnL jobs for broker fills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.jobs.result import JobResult, save_reports
from daybreak.operators import fills as fill_ops
from daybreak.sources.storage import TempTableStore, save_parquet


def reconcile_fills(order_log: DataFrame, fills: DataFrame, output: str) -> JobResult:
    """Reconcile submitted orders with their fills and write the result to `<output>/reconciled_orders`.

    The reports list ignored orders, ignored fills and symbols with position mismatches.
    """
    with TempTableStore(fills.sparkSession, "fills") as temp_store:
        matched_fills = temp_store.keep(fill_ops.match_fills(fills, order_log))
        reconciled_df = save_parquet(
            fill_ops.reconcile_orders(order_log, matched_fills),
            f"{output}/reconciled_orders",
        )
        reports = save_reports(
            output,
            ignored_orders=fill_ops.get_ignored_orders(order_log),
            ignored_fills=matched_fills.filter(F.isnotnull("reason")).drop(
                "symbol", "direction"
            ),
            drifted_holdings=fill_ops.find_position_mismatches(reconciled_df),
        )
    return JobResult(reconciled_df, reports)


def build_pnl_statement(
    order_log: DataFrame, fills: DataFrame, ticks: DataFrame, output: str
) -> JobResult:
    """Write daily holdings and PnL to `<output>/pnl_statement`, and report fills that cannot be priced."""
    with TempTableStore(fills.sparkSession, "fills") as temp_store:
        matched_fills = temp_store.keep(fill_ops.match_fills(fills, order_log))
        statement = fill_ops.pnl_statement(
            temp_store.keep(fill_ops.with_cumulative_shares(matched_fills)), ticks
        )
        saved_df = save_parquet(statement, f"{output}/pnl_statement")
        return JobResult(
            saved_df,
            save_reports(output, unpriced_fills=fill_ops.unpriced_fills(matched_fills)),
        )
