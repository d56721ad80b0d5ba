"""DataFrame-to-DataFrame reports.

``rules`` (row predicates and listings), ``quality`` (duplicates, padding,
orphans), ``profiling`` (extent, nulls, columns, time and quality),
``cleaning`` (cleaned views, target lookup), ``kpis`` (production measures),
``timeline`` (consecutive intervals, runs, clock splits), ``checks`` (rule
tags per row), ``approx`` (sketch-based summaries), ``analytics`` (forecast,
anomalies, clusters) and ``suggest`` (closest names for orphans).
"""
