"""Storage access for postings: input tables, raw snapshots, processed files and the warehouse."""
