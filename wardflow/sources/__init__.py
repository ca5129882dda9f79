"""Landing-zone scans and layer table I/O."""
