"""Finance and operations metrics for a reporting period, computed from stored tables only."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.finance.gap import revenue_gap_by_type, revenue_gap_total
from careledger.kpis.consultations import flagged_repeat_contact_rate
from careledger.kpis.scorecard import KPI_NAMES, compute_all_kpis
from careledger.models.layers import MONTH_COLUMNS
from careledger.operators.joins import union_tables
from careledger.sources.warehouse import Snapshot


@dataclass(frozen=True)
class Period:
    """An inclusive range of months, each given by its first day. With no bounds it covers all rows, including null dates."""

    name: str = "all"
    first_month: date | None = None
    last_month: date | None = None

    @classmethod
    def named(cls, name: str) -> Period:
        """Parse a period such as ``all``, ``2025-06``, ``2025-Q2`` or ``2024-11..2025-02``."""
        if name == "all":
            return cls()
        if quarter_match := re.fullmatch(r"(\d{4})-Q([1-4])", name):
            year = int(quarter_match[1])
            end_month = 3 * int(quarter_match[2])
            return cls(name, date(year, end_month - 2, 1), date(year, end_month, 1))
        if month_match := re.fullmatch(r"(\d{4}-\d\d)(?:\.\.(\d{4}-\d\d))?", name):
            return cls(
                name,
                *[
                    date.fromisoformat(f"{month}-01")
                    for month in month_match.groups(month_match[1])
                ],
            )
        raise ValueError(
            f"A period is all, a month, a quarter or a range of months, not {name!r}"
        )

    def contains(self, date_col: str) -> Column:
        """Return a predicate for dates within the period, in a form that allows partition and file pruning."""
        predicate = F.lit(True)
        if self.first_month:
            predicate &= F.col(date_col) >= self.first_month
        if self.last_month:
            predicate &= F.col(date_col) <= F.last_day(F.lit(self.last_month))
        return predicate


def build_period_report(snapshot: Snapshot, period: Period = Period()) -> DataFrame:
    """Return one row per ``figure``: the revenue gap by discrepancy type, plus the total gap and KPIs with a null type.

    Order KPIs use orders placed in the period; net revenue uses orders paid in it. Consultation
    KPIs count rows of the operations mart, where a duplicated order also duplicates its consultations.
    """
    tables = {name: snapshot.read(name) for name in MONTH_COLUMNS}
    paid_orders, reconciliation, consultations = (
        tables[name].filter(period.contains(month_col))
        for name, month_col in MONTH_COLUMNS.items()
    )
    placed_orders = tables["int_orders"].filter(period.contains("order_date"))
    metrics = union_tables(
        _unpivot_metrics(revenue_gap_by_type(reconciliation), "discrepancy_type"),
        _unpivot_metrics(revenue_gap_total(reconciliation, paid_orders)),
        _unpivot_metrics(
            compute_all_kpis(
                placed_orders, consultations, repeat_contact=flagged_repeat_contact_rate
            ).select(*KPI_NAMES)
        ),
    )
    return metrics.select(F.lit(period.name).alias("period_name"), "*")


def _unpivot_metrics(report: DataFrame, *keys: str) -> DataFrame:
    value_cols = [
        F.col(name).cast("double").alias(name)
        for name in report.columns
        if name not in keys
    ]
    return report.unpivot(list(keys), value_cols, "figure", "value")
