"""Column-expression builders: the line grammar, slot keys and
great-circle geometry."""
