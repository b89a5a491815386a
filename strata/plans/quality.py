"""Data-quality rules and gates.

Each rule set is evaluated in as few passes as possible: row-level counts and the
per-key duplicate count share one grouped aggregation, and a single-row result
is turned into report rows with ``stack`` so the report is still a DataFrame.
Only the finished report (a handful of rows) is ever collected, by ``enforce``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """A gate found failing rules; ``report`` holds the complete report rows."""

    def __init__(self, message: str, report: list[dict]):
        super().__init__(message)
        self.report = report


def _as_rows(single: DataFrame, rules: Sequence[tuple[str, str]], label: str = "rule") -> DataFrame:
    """Turn one row of per-rule failure counts into ``(label, failures, passed)`` rows."""
    items = F.array(*[
        F.struct(F.lit(name).alias(label), F.col(col).cast("bigint").alias("failures"))
        for name, col in rules
    ])
    out = single.select(F.explode(items).alias("r")).select("r.*")
    return out.withColumn("passed", F.col("failures") == 0)


def _positive(amount: str = "amount", null_fails: bool = False):
    bad = F.col(amount) <= 0
    if null_fails:
        bad = F.col(amount).isNull() | bad
    return F.count_if(bad)


def order_rule_counts(silver: DataFrame, key: str = "order_id", null_amount_fails: bool = False) -> DataFrame:
    """One row: ``positive_amount`` and ``unique_order_id`` failure counts.

    One grouped pass: per key the row count and the bad-amount count, then a
    global sum.  NULL keys group together and count as one value.
    """
    per_key = silver.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), _positive(null_fails=null_amount_fails).alias("_bad")
    )
    return per_key.agg(
        F.coalesce(F.sum("_bad"), F.lit(0)).alias("positive_amount"),
        F.count_if(F.col("_n") > 1).alias("unique_order_id"),
    )


def check_positive_amounts(silver: DataFrame) -> DataFrame:
    """Rule ``positive_amount``: rows with amount <= 0; NULL amounts pass."""
    counts = silver.agg(_positive().alias("positive_amount"))
    return _as_rows(counts, [("positive_amount", "positive_amount")])


def check_duplicate_order_ids(silver: DataFrame) -> DataFrame:
    """Rule ``unique_order_id``: distinct ids (NULL as one) on more than one row."""
    counts = silver.groupBy("order_id").count().agg(
        F.count_if(F.col("count") > 1).alias("unique_order_id")
    )
    return _as_rows(counts, [("unique_order_id", "unique_order_id")])


def orders_gate_report(silver: DataFrame) -> DataFrame:
    """The silver orders gate: ``positive_amount`` then ``unique_order_id``."""
    counts = order_rule_counts(silver)
    return _as_rows(counts, [("positive_amount", "positive_amount"), ("unique_order_id", "unique_order_id")])


def check_excel_orders(silver: DataFrame) -> DataFrame:
    """The workbook gate: repeated trimmed ids, then NULL or non-positive amounts."""
    counts = order_rule_counts(silver, null_amount_fails=True)
    return _as_rows(counts, [("unique_order_id", "unique_order_id"), ("positive_amount", "positive_amount")])


def gate_failure_rows(silver_orders: DataFrame, silver_excel: DataFrame) -> DataFrame:
    """The silver rows that hold gold back, each with the bronze row to correct.

    Both tables carry the key of their source row: ``row_id``, and ``file_name``
    with ``sheet_row``.  An order fails with an amount of 0 or less; a workbook
    order when its trimmed id occurs again, so all rows of such an id are listed.
    """
    bad_amounts = silver_orders.where("amount <= 0").select(
        F.lit("silver.orders_cleaned").alias("table_name"), F.lit("positive_amount").alias("rule"),
        "order_id", "amount", F.lit(None).cast("string").alias("file_name"), F.col("row_id").alias("source_row"))
    same_id = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    repeated = silver_excel.withColumn("_rows", same_id).where("_rows > 1").select(
        F.lit("silver.excel_orders_cleaned").alias("table_name"), F.lit("unique_order_id").alias("rule"),
        "order_id", "amount", "file_name", F.col("sheet_row").alias("source_row"))
    return bad_amounts.unionByName(repeated)


def user_integrity_counts(silver_users: DataFrame) -> DataFrame:
    """One row: ``dup_ids`` (rows minus distinct non-NULL ids) and ``null_emails``."""
    return silver_users.agg(
        (F.count(F.lit(1)) - F.count_distinct("user_id")).alias("dup_ids"),
        (F.count(F.lit(1)) - F.count("email_address")).alias("null_emails"),
    )


def check_user_integrity(silver_users: DataFrame) -> DataFrame:
    """The users gate as one row: ``dup_ids``, ``null_emails``, ``passed``."""
    counts = user_integrity_counts(silver_users)
    return counts.select(
        F.col("dup_ids").cast("bigint"),
        F.col("null_emails").cast("bigint"),
        ((F.col("dup_ids") == 0) & (F.col("null_emails") == 0)).alias("passed"),
    )


def user_integrity_rows(silver_users: DataFrame) -> DataFrame:
    """The users gate as report rows ``dup_ids`` and ``null_emails``."""
    return _as_rows(user_integrity_counts(silver_users), [("dup_ids", "dup_ids"), ("null_emails", "null_emails")])


def check_unique_user_ids(silver_users: DataFrame) -> DataFrame:
    """Declarative uniqueness test: non-NULL user ids on more than one row."""
    return (
        silver_users.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_null_users(silver_users: DataFrame, columns: Sequence[str] = ("user_id", "email_address")) -> DataFrame:
    """Declarative not-null tests: NULL count per column, in one pass."""
    counts = silver_users.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _as_rows(counts, [(c, c) for c in columns], label="column_name")


def enforce(report: DataFrame, label: str = "rule", what: str = "quality gate") -> list[dict]:
    """Collect a finished report (a few rows) and raise when any rule failed."""
    rows = [r.asDict() for r in report.collect()]
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r[label]}={r['failures']}" for r in failed)
        raise QualityGateError(f"{what} failed: {detail}", rows)
    return rows


def enforce_user_integrity(report: DataFrame) -> dict:
    """Collect the one-row users gate and raise when ``dup_ids`` or ``null_emails`` is above 0."""
    row = report.collect()[0].asDict()
    if not row["passed"]:
        raise QualityGateError(
            f"users gate failed: dup_ids={row['dup_ids']}, null_emails={row['null_emails']}", [row]
        )
    return row
