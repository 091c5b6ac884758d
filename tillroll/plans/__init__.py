"""The batch jobs, one package per subject.

In each package, ``queries`` holds the runnable jobs, which take a session and the folder of the raw feeds. The
other modules hold their logic as functions over DataFrames, and ``sql`` states the exact results independently.
"""
