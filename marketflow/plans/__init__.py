"""Domain-independent distributed query patterns shared by the operators."""
