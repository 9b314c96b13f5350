"""Column expressions: dates, bounded-window indicators and recursive folds."""
