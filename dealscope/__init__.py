"""dealscope: price comparison and deal scoring as Spark DataFrame jobs.

The engine turns saved shopping-search responses into clean listings,
keeps a bounded price history per search phrase, scores every offer
against its phrase's price range and reports the best offer on each
platform, for any number of phrases at once.

Layout:

* ``functions`` - column expressions (white space, keys, prices, scores).
* ``sources`` - table readers and writers, snapshots and the work folder.
* ``operators`` - ``DataFrame -> DataFrame`` steps that chain with
  ``DataFrame.transform``.
* ``plans`` - end-to-end jobs that take ``(spark, folder)`` and return a
  DataFrame over the tables in that folder.
* ``streaming`` - Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
