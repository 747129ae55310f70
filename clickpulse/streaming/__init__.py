"""Structured Streaming forms of the product, session, ingest and presence branches.

Each branch reads the log with an explicit schema, bounds its state with an
event-time watermark of one minute of grace, and writes absolute values with
``foreachBatch`` into the metric store, so a restart from the checkpoint or a
repeated micro-batch changes no final value.
"""
