"""Readers and writers for partitioned directories, CSV archives, topics, the tick table and the serving tables."""
