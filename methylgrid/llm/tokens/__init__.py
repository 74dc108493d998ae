"""Token ids stored as Re-Pair grammars, with random access to any range."""
