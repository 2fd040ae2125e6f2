"""Rule counting for data-quality checks.

A check is a list of (rule, severity, condition) triples evaluated in one
aggregate over the table. A condition that is null (a comparison with a null
operand) is not a violation. Only the per-rule counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str  # "error" or "warning"
    condition: Column


class QualityGateError(RuntimeError):
    """Raised when a check reports errors; the job stops before writing."""


def rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule (zeros included): rule, severity, violations."""
    counts = df.agg(*[F.count_if(F.coalesce(r.condition, F.lit(False))).alias(f"r{i}")
                      for i, r in enumerate(rules)])
    entries = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity"),
                        F.col(f"r{i}").cast("bigint").alias("violations"))
               for i, r in enumerate(rules)]
    return counts.select(F.inline(F.array(*entries)))


def raise_on_errors(report: DataFrame, what: str = "check") -> DataFrame:
    """Stop the job when any error rule has violations; return the report."""
    bad = report.where((F.col("severity") == "error") & (F.col("violations") > 0)).collect()
    if bad:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in bad)
        raise QualityGateError(f"{what} failed: {detail}")
    return report
