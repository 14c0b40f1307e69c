"""Read inputs with explicit schemas, write and publish tables, and materialize intermediate results."""
