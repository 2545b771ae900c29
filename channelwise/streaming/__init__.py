"""Structured Streaming jobs that incrementally update stored tables.

None of them uses a watermark: corrections can arrive at any time, and late rows are never dropped.
Each ``start_*`` function returns the running query. By default it processes the available files and
stops; pass a trigger interval as ``every``, such as ``"5 minutes"``, to keep it running.
"""
