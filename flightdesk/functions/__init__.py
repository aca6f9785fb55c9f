"""Column expressions and the parser of export records."""
