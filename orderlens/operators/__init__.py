"""Analyses over canonical order lines.

Each function takes lazy DataFrames (order lines, and the country-code lookup
where needed) and returns a lazy DataFrame; nothing is collected.
"""
