"""WARC archives as seekable Zstandard bundles, with an index from record to frame and offset."""
