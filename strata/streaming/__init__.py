"""Structured Streaming jobs over appended deliveries.

Two patterns are used.  Where the final table must equal a batch job over
everything delivered (upserts, lifecycle tracking, distinct counts), each
micro-batch is merged into a compact stored state, and only the results of the
keys it touched are restated from it (``restate``).  Where Spark's own streaming state
expresses the result (running counts and means, watermarked windows), the native
stateful operators are used.  Both restart from their checkpoint without double
counting.
"""
