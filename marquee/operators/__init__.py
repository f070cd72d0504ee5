"""Table-level operators: routing and conforming sites, artist resolution, deduplication,
graph grouping, sketches and keyed merges."""
