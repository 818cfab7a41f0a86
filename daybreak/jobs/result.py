"""The job result type and a helper for saving reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from daybreak.session import run_concurrently
from daybreak.sources.csv_tables import save_csv


@dataclass(frozen=True, eq=False)
class JobResult:
    """A job's main output table and its saved run reports, keyed by name."""

    table: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


def save_reports(output: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write each report as CSV to `<output>/reports/<name>` and return the saved reports by name."""
    write_tasks = [
        partial(save_csv, report, f"{output}/reports/{name}")
        for name, report in reports.items()
    ]
    return dict(
        zip(
            reports,
            run_concurrently(next(iter(reports.values())).sparkSession, *write_tasks),
            strict=True,
        )
    )
