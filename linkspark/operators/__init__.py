"""Relational operators over the graph, the feed, the request log and the feature table."""
