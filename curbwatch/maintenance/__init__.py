"""Table maintenance jobs: merges, late-arriving data, compaction and quarantine."""
