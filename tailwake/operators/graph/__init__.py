"""Table-to-RDF conversion and graph analysis."""
