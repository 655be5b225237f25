"""Column expressions for tokenization, strict parsing, hashing and sketch estimation."""
