"""Filters and aggregates for computing total payment volume (TPV).

Amounts stay decimal until they reach a model, so sums never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status and payment types included in TPV, as spelled in the source payment systems.
APPROVED = "aprobada"
SALE = "venta"
REFUND = "devolucion"

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def is_approved() -> Column:
    return F.col("status") == APPROVED


def is_sale() -> Column:
    return F.col("txn_type") == SALE


def is_sale_or_refund() -> Column:
    return F.col("txn_type").isin(SALE, REFUND)


def is_approved_sale_or_refund() -> Column:
    """Check whether a payment is an approved sale or refund. Values must match exactly."""
    return is_approved() & is_sale_or_refund()


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def amount_with_tip() -> Column:
    """Return an operational payment's amount plus tip. Nulls count as 0; refunds keep their sign."""
    return null_to_zero("amount") + null_to_zero("tip")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum, or 0 if all amounts are null. Re-aggregating keeps the same type."""
    return null_to_zero(F.sum(amount)).cast(TOTAL_TYPE)
