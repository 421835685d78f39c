"""txnwatch: transaction monitoring on Apache Spark.

The package cleans raw transaction feeds, measures every amount against its
population (z-score), scores and classifies the outliers against customer and
population averages, assembles evidence, drafts and checks report narratives
through a pluggable text backend, applies reviewers' decisions and keeps an
append-only audit trail.  Every step is a DataFrame -> DataFrame function, so
Catalyst plans the whole chain and nothing is collected on the driver.

Layout:
    functions/  Column -> Column helpers (amount cleaning, keys, dates, text)
    sources/    feed schemas, readers, ingestion and sinks
    operators/  DataFrame operators (statistics, scoring, evidence, reviews ...)
    plans/      named jobs over the feed tables, one function per job
    streaming/  Structured Streaming versions of the live-feed jobs
"""

from txnwatch.config import MonitorConfig

__all__ = ["MonitorConfig"]
__version__ = "0.1.0"
