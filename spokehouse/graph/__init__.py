"""Graph algorithms over stations and accounts.

Nodes and edges stay in DataFrames; only a few scalars are collected to the driver for loop control.
Each iteration is materialized to the shared scratch directory, which keeps query plans short and
limits recomputation after an executor failure to one iteration.
"""
