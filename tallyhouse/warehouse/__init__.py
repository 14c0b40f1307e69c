"""The hash-keyed warehouse built with the current business rules: staging, dimensions, the fact table and marts."""
