"""Operators for preparing language-model training data: tokens, packing, fingerprints, filters and archives."""
