"""Relational building blocks: joins, aggregates, rankings, checks, sketches."""
