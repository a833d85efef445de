"""Column expressions for ids, text, timestamps, vectors, payloads and filters."""
