"""Spark batch and streaming jobs for weather-station readings and hyperlinked page dumps.

The climate side validates raw station readings and produces mergeable per-station
and per-station-year summaries, truncated or exact means, yearly series and text
reports.  The graph side turns an XHTML page dump into a link graph, ranks its
pages with PageRank and reports convergence and the top pages.

Every operator is a plain function from DataFrames to DataFrames, so jobs compose
with ``DataFrame.transform`` and stay inside Catalyst's optimizer.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
