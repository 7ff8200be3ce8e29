"""Column-level building blocks: decoding, encoding, predicates and text rules."""
