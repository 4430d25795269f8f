"""Operators for preparing language-model training data: cleaning, de-duplication, mixing, encoding, packing and search."""
