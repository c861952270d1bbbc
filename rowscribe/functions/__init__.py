"""Column functions: typed printing, printf templates, quoting, charsets."""
