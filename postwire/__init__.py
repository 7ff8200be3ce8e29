"""postwire: Spark jobs for a social-post message pipeline.

A producer publishes posts as JSON messages to an append-only topic; a consumer
decodes them, keeps the popular Monday-to-Thursday posts and writes five fields
as JSON to a processed topic. This package expresses every step of that flow,
plus the monitoring, reconciliation and analytics around it, as Spark
DataFrame / Structured Streaming jobs that work the same on a batch table of
landed messages and on a live stream.
"""

__all__ = ["schema", "session"]
