"""Readers and writers: Parquet, delimited text, code-list text files and partitioned sinks."""
