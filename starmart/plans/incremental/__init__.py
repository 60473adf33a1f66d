"""Incremental updates of stored tables from change feeds.

The star schema tables in `data_dir` are the base snapshot for the feeds. A feed may contain the full
change history or only the latest batch; changes that have already been applied are skipped.
"""
