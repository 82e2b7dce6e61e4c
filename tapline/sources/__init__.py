"""Storage I/O for raw inputs, lakehouse layers and intermediate tables."""
