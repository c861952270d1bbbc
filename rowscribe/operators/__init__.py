"""Row operators: path projection, column specs and record rendering."""
