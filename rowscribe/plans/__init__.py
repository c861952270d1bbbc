"""Document plans: dataset selection, sections, positions and export specs."""
