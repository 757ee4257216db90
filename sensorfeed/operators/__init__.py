"""DataFrame operators: snapshots, messages, readings analytics, stations, topic health."""
