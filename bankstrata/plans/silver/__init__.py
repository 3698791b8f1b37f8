"""Jobs that build and maintain the silver layer: cleaning, loads, reloads, merges, compaction and CSV export."""
