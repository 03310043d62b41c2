"""Column contracts of the raw tables.

Raw tables arrive as exported from the operational database: ids are
integers, dates and amounts are text.  Each contract lists the columns a job
needs (required) and the columns it uses when present (optional).  Other
columns pass through staging untouched.  ``_seq`` is the arrival order of a
row; deduplication keeps the first-arrived row, so ``users`` and
``sessions`` need it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    """Columns of a raw table in stored order; ``optional`` names may be absent."""

    name: str
    columns: Mapping[str, T.DataType]
    optional: frozenset = field(default_factory=frozenset)

    @property
    def required(self) -> dict[str, T.DataType]:
        return {c: t for c, t in self.columns.items() if c not in self.optional}

    @property
    def schema(self) -> T.StructType:
        """The full declared schema in stored column order."""
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns.items()])

    def missing_columns(self, df: DataFrame) -> list[str]:
        present = set(df.columns)
        return [c for c in self.required if c not in present]


_L, _S, _B = T.LongType(), T.StringType(), T.BooleanType()
_MONEY = T.DecimalType(18, 2)

RAW_TABLES: dict[str, TableContract] = {
    "users": TableContract(
        "users", {"user_id": _L, "signup_date": _S, "region": _S, "_seq": _L}
    ),
    "sessions": TableContract(
        "sessions",
        {
            "session_id": _L,
            "user_id": _L,
            "session_date": _S,
            "utm_source": _S,
            "utm_medium": _S,
            "utm_campaign": _S,
            "_seq": _L,
        },
        frozenset({"utm_campaign"}),
    ),
    "plans": TableContract("plans", {"plan_id": _L, "plan_name": _S, "price": _MONEY}),
    "subscriptions": TableContract(
        "subscriptions",
        {
            "subscription_id": _L,
            "user_id": _L,
            "plan_id": _L,
            "start_date": _S,
            "end_date": _S,
            "status": _S,
        },
        frozenset({"end_date"}),
    ),
    "invoices": TableContract(
        "invoices",
        {
            "invoice_id": _L,
            "subscription_id": _L,
            "period_start": _S,
            "period_end": _S,
            "invoice_date": _S,
            "amount": _S,
            "is_paid": _B,
        },
    ),
    "app_events": TableContract(
        "app_events",
        {
            "event_id": _L,
            "user_id": _L,
            "event_date": _S,
            "event_name": _S,
            "received_at": T.TimestampType(),
        },
        frozenset({"event_name"}),
    ),
    "channel_spend": TableContract(
        "channel_spend", {"channel": _S, "month": _S, "spend": _MONEY}
    ),
}

# The six tables the staging job reads.
STAGING_INPUTS = ("users", "sessions", "plans", "subscriptions", "invoices", "app_events")


class ContractViolation(ValueError):
    """Raised once, naming every table or column that a job cannot run without."""


def check_contracts(tables: Mapping[str, DataFrame], names=STAGING_INPUTS) -> None:
    """Check the required columns of every named table before any work starts.

    Collects all problems first and raises a single error naming each missing
    table and each missing column.  Only schemas are inspected; no data is read.
    """
    problems: list[str] = []
    for name in names:
        df = tables.get(name)
        if df is None:
            problems.append(f"missing table {name}")
            continue
        for col in RAW_TABLES[name].missing_columns(df):
            problems.append(f"missing column {name}.{col}")
    if problems:
        raise ContractViolation("; ".join(problems))
