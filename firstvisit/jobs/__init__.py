"""Runnable jobs: each takes a SparkSession, a folder of export tables and its own parameters."""
