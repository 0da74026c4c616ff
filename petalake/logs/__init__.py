"""Job log parsing, routing, storage, retention and search."""
