"""Domain-agnostic distributed operators, parameterized by column name."""
