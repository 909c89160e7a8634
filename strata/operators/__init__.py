"""Reusable DataFrame operators.

They take DataFrames and column names and know nothing about the sources they are
applied to; ``strata.plans`` composes them into the warehouse.
"""
