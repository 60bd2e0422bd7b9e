"""DataFrame-to-DataFrame operators, independent of the marketplace schema."""
