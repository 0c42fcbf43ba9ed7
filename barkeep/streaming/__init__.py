"""Structured Streaming loads: landed payloads applied as they arrive.

Each stream reads landed files with a declared schema, and a checkpoint
records which files were consumed, so a restart skips them. No watermark is
set: a payload that lands days late still applies to its own day. Every
micro-batch is merged with an idempotent, order-independent rule (the version
store of ``barkeep.operators.upsert`` or a keyed set), so a batch that is
retried after a failure, or any split of the input into batches, gives the
same final tables.
"""
