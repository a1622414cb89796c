"""Structured Streaming jobs: landing, order-fact upsert, daily revenue and run alerts.

Sources are folders that receive Parquet files as extracts arrive (``sources.read_arrivals``).
Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it ended and
never lands, counts or alerts a row twice.
"""
