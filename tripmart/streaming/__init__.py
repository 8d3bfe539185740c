"""Tables maintained incrementally with Structured Streaming.

These jobs use no watermarks: meters report days late and files arrive out of order, and late data must never be
dropped. Spark's state store would therefore grow without bound, so state is kept in partitioned tables instead, and
each micro-batch rewrites only the affected partitions.

Every job can be stopped at any time and restarted on the same output folder.
"""
