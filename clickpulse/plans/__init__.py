"""Runnable jobs: each takes ``(spark, root)``, reads the landed tables
under ``root`` and returns the result as a lazy DataFrame."""
