"""Jobs that process catalog text and embeddings: terms, names and near-duplicate detection."""
