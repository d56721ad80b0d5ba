"""bakeline: Spark jobs for biscuit-line machine-state logs.

The library loads CSV extracts into a star schema (a machine-state log plus
machine, product and target-speed dimensions), audits the tables for nulls,
duplicates, impossible values, padded names and orphan keys, and computes
production measures: planned, down and run time, output, quality, performance
against target speed and downtime by cause.

Every operator is a DataFrame-to-DataFrame function built on Spark's own
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
