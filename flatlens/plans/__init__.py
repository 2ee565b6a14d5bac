"""Whole jobs over a folder of project tables, one function per report or load.

Every job takes the session and the folder holding the tables
(``<folder>/<table>.parquet``), plus its own parameters, and returns a
lazy DataFrame.  Jobs that write take their output location from
arguments, or, when they are run as reports, use a fresh folder under the
cluster's shared checkpoint directory.
"""
