"""Column expressions: field extraction, strict number and time parsing, CSV, tokens, labels."""
