"""storepulse: online-store event analytics on Spark.

The package turns raw JSON event lines (clicks, cart adds, purchases and
shipment updates) into three products:

* an hour-partitioned raw archive and a live feed of the lines as received,
* trending-product alerts from 20 s event-time windows sliding by 5 s,
* a date-partitioned table of daily per-product funnel and revenue metrics.

Everything is expressed as DataFrame transformations so that the same
functions serve batch replays and Structured Streaming jobs. Sub-packages:

``functions``  column-level helpers (JSON decoding, time parsing, measures)
``sources``    readers and writers of the archive, the alert store, the catalog
``operators``  DataFrame -> DataFrame building blocks (windows, lateness, ...)
``plans``      complete jobs and reports over a data folder
``streaming``  Structured Streaming jobs (ingest, feed, live trend alerts)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
