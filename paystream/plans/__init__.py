"""Runnable jobs: each takes the Spark session and a folder of tables."""
