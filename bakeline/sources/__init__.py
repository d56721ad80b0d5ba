"""Inputs and outputs: table schemas and readers, CSV extract files read as
lines, extract parsing and load status, dimension upserts, and the store
that writes result tables."""
