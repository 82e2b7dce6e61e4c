"""Domain-independent DataFrame operators, all robust to data skew."""
