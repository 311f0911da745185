"""Table schemas, readers, writers and the topic encoding."""
