"""Readers and writers: yearly reading files, page dumps (plain or bzip2), adjacency
text, rank snapshots, text reports and versioned tables."""
