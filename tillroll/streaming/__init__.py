"""Structured Streaming jobs over folders of continuously arriving Parquet files.

None of the jobs sets a watermark: payments can precede their activity by months and rows can arrive weeks late, and
late data must never be dropped. Results are independent of batch boundaries and file order.
"""
