"""Structured Streaming jobs that incrementally update tables as crawl data arrives.

Crawl rows can be arbitrarily late and must not be dropped, so a watermark could never evict
state. The streaming queries are therefore stateless: each micro-batch is aggregated and committed
under its batch ID to ``shelfworth.sources.versioned`` tables. A batch replayed after a restart
skips the commits it already made, and results do not depend on arrival order.
"""
