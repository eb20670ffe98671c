"""Column expressions: lenient typing, text cleaning, CSV field splitting."""
