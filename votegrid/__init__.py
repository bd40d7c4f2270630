"""votegrid: voter-file, census and canvass analytics as Spark DataFrame jobs.

The package is organised in layers:

* ``votegrid.sources``   - reading the raw tables, typed lookup seeds, remote
  warehouse queries, and the sinks that store and publish results.
* ``votegrid.functions`` - column expressions (code splitting, padding,
  recodes, labels) that stay inside Spark's generated code.
* ``votegrid.operators`` - reusable relational building blocks: exact and
  approximate conditional distinct counts, frequency funnels, weighted
  apportionment, multi-dimension pivots, data-quality rules.
* ``votegrid.plans``     - the user-facing reports and marts built from them.
* ``votegrid.streaming`` - the same canvass reports kept current while the
  contact log streams in.
* ``votegrid.jobs``      - one entry point per report taking
  ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
