"""quarry: batch and streaming data pipelines built on Spark's DataFrame API.

The package turns raw feeds (dated file drops, delimited exports, JSON lookups,
partitioned trip files, scraped listings and incident reports) into curated
tables, reports and model-ready features.  Every operator is a plain function
over ``DataFrame`` or ``Column`` so it composes with ``df.transform`` and leaves
planning to Catalyst.

Layout:

* ``quarry.sources``   -- readers, writers and table maintenance (upserts,
  partition rewrites, audited merges, transcoding).
* ``quarry.functions`` -- column expressions: text, parsing, dates, JSON.
* ``quarry.operators`` -- relational helpers, profiling, feature engineering
  and statistics.
* ``quarry.plans``     -- end-to-end jobs per domain (racing, health, taxi,
  rentals, listing features, incidents, property cards, match events).
* ``quarry.streaming`` -- file-arrival ingestion, streaming upserts and
  tumbling windows.
"""

__version__ = "0.1.0"
