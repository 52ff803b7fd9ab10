"""DataFrame-to-DataFrame operators: readings, climate statistics, page parsing,
link graphs, PageRank and ranking."""
