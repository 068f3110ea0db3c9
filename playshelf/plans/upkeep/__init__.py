"""Table maintenance: incremental batch updates, historical rebuilds and compaction."""
