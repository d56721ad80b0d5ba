"""Composed jobs: the scorecard, the full audit, extract loading and the
nightly refresh, and ``jobs`` with one ``(spark, data_dir)`` function per
report."""
