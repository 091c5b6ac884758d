"""Incremental updates to stored tables, recomputing only the rows affected by each load.

Each merge takes an open commit and the load's feeds. It reuses the batch logic on the affected rows, so the stored
table matches a full rebuild even with late, duplicate or out-of-order data.
"""
