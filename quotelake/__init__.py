"""quotelake: price-tick ingestion, curation and warehouse loading on Apache Spark.

Price ticks ``(symbol, price, timestamp)`` travel through three zones:

* the raw zone: JSON lines under ``year=Y/month=M/day=D/`` folders, landed from
  captured HTTP responses of price APIs;
* the curated zone: Parquet partitioned by ``year, month, day``, produced by
  cleaning and normalising the raw zone in batch or as a checkpointed file stream;
* the warehouse: a fact table loaded incrementally by keyed replace, guarded by a
  load ledger, with a staging table in between.

Every job is a Spark DataFrame / Structured Streaming plan; paths, keys and the
clock are arguments.
"""

