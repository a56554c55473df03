"""Structured Streaming jobs that update tables incrementally as Parquet files arrive.

Claims can be reported years late, so no job uses a watermark and late data is never dropped.
Final results are independent of arrival order, batch size and restarts.
"""
