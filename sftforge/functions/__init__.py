"""Column functions: text templates, hashing and tokenisation."""
