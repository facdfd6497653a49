"""autolot: Spark jobs for a used-car listing marketplace.

The package turns the marketplace's tables (listings and their catalogues,
raw master files, load bookkeeping, change log and crawled pages) into
catalogue pages, data-quality reports, privacy-safe documents, incremental
loads and streams.  Every job is a DataFrame plan; nothing passes whole
through the driver.

Layout:

* ``functions``  column expressions (trimming, masking, pseudonyms, times)
* ``sources``    readers for CSV text, saved HTML and JSON pages, JDBC
* ``operators``  DataFrame-in, DataFrame-out jobs grouped by domain
* ``streaming``  Structured Streaming jobs with checkpoints
* ``plans``      one ``(spark, root)`` entry point per job over a table folder
"""

__version__ = "0.1.0"
