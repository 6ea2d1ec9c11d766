"""Column expressions for text, timestamps, markup, response payloads and scores."""
