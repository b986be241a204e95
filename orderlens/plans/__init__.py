"""Batch plans: result tables with whole-table commits, the report run, SQL over results."""
