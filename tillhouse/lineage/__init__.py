"""Table lineage: declared dependencies, dependencies observed in the warehouse, and analyses of both graphs."""
