"""The nightly run: orders, workbooks and users refreshed in one lasting warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from strata.jobs import bronze_excel, bronze_orders, bronze_users
from strata.plans.quality import QualityGateError
from strata.warehouse.store import Warehouse

# The tables each job fills, from bronze to gold.
JOB_TABLES = {
    "orders": (bronze_orders.ORDERS, bronze_orders.SILVER_ORDERS, bronze_orders.GOLD_KPIS),
    "workbooks": (bronze_excel.BRONZE_EXCEL, bronze_excel.SILVER_EXCEL, bronze_excel.GOLD_EXCEL),
    "users": (bronze_users.BRONZE_USERS, bronze_users.SILVER_USERS, bronze_users.GOLD_USERS),
}


def run_nightly(wh: Warehouse, workbooks: str, payloads: DataFrame, now: _dt.datetime) -> DataFrame:
    """Run all three jobs in ``wh``, one after the other, and report what its tables then hold.

    A job whose gate fails leaves its gold table as it was, and the others still
    run.  So they do after any other error, but then the run ends with these
    errors instead of a report.  Returns per table ``job``, ``table_name``,
    ``row_count`` and ``gate_passed``.
    """
    jobs = {
        "orders": lambda: bronze_orders.run_orders_elt(wh, now),
        "workbooks": lambda: bronze_excel.run_excel_clean(wh, workbooks, now),
        "users": lambda: bronze_users.run_users_elt(wh, payloads, now),
    }
    passed, errors = {}, []
    for job, run in jobs.items():
        try:
            run()
            passed[job] = True
        except QualityGateError:
            passed[job] = False
        except Exception as error:
            errors.append(error)
    if errors:
        raise ExceptionGroup("jobs of the nightly run broke off", errors)
    return wh.spark.createDataFrame(
        [(job, table, wh.read(table).count(), passed[job]) for job, names in JOB_TABLES.items() for table in names],
        "job string, table_name string, row_count bigint, gate_passed boolean")
