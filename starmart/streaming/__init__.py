"""Structured Streaming jobs: continuous ingest, state tables and change application.

Sources are folders where new Parquet files arrive.  Stateful results are kept in
Spark's state store (checkpointed).  Each micro-batch appends its changed rows to a
Parquet table, or merges them into a table of the lake; a replayed batch replaces what
it wrote before, so a restart neither loses nor repeats an update.
"""
