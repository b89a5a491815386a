"""Runnable jobs taking ``(spark, data_dir)`` (workbook jobs take the workbook folder)."""
