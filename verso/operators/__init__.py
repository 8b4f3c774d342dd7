"""DataFrame -> DataFrame operators. Column names are parameters where it matters."""
