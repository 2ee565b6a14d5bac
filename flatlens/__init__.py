"""flatlens: a Spark-native pipeline for flat-for-sale listings.

The package turns stored crawl pages, landed JSON records and stored
geocoder answers into a typed, geocoded listings table, keeps that table
current with batch and streaming upserts, and answers market questions
over it.  Every operator is a function from DataFrame to DataFrame (or
Column to Column), so Catalyst sees one declarative plan per job.

Modules:

* ``functions``  column expressions: field cleaning, addresses, distance.
* ``sources``    readers and writers: project tables, landed records,
                 versioned Parquet tables, JDBC.
* ``operators``  the relational building blocks: page extraction, chain
                 walks, geocode resolution, normalization, merge, history,
                 market analytics, models, graphs and sketches.
* ``plans``      whole jobs over a folder of tables, one per report.
* ``streaming``  Structured Streaming versions of the refresh jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
