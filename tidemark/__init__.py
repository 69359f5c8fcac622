"""tidemark: resumable stream-to-CSV ingestion on Spark Structured Streaming.

Records arrive from Kafka or a file stream, are decoded, and each record's
offset and payload is appended to a CSV archive; after any restart the job
works out from the archive itself where every topic partition stopped.
Around the ingest sit the tools to keep such an archive healthy: resume and
start positions, reconciliation with the source, duplicate, hole and file
reports, compaction and idempotent merges, and checks of the incoming
records.
"""

__version__ = "0.1.0"
