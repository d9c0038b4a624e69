"""Readers and writers: headered CSV, JSON-lines logs, capture folders,
versioned snapshots and append-only report stores."""
