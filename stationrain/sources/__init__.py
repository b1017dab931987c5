"""Table scans, payload decoding and table writes."""
