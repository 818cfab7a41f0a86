"""Column expressions for date and time handling, value cleaning, strategy formulas and statistics."""
