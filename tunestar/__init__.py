"""tunestar: a Spark-native loader and analytics layer for a music-listening star schema.

Raw song metadata records and app activity events become a fact table of plays
(``songplays``) with ``songs``, ``artists``, ``users`` and ``time`` dimensions.
Everything runs as Spark DataFrame plans: ingestion, cleaning, first-writer-wins
dimension loads, type-1 upserts, data-quality reports, incremental and streaming
loads, and analyst queries over the result.
"""

__version__ = "0.1.0"
