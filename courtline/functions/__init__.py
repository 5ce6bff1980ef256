"""Column expressions for the text, numbers, timestamps, nested payloads and HTML in the raw feeds."""
