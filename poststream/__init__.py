"""Spark jobs for a hashtag-routed stream of short social posts.

Posts land as JSON feed lines, are routed by watched hashtag into a keyed
message log, cleaned, scored for sentiment against a lexicon, written to a
search index, embedded as vectors, and periodically clustered and projected
to two dimensions.  Every job is a DataFrame -> DataFrame function that runs
unchanged on a laptop or on a cluster; streams use Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
