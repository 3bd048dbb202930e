"""Column expressions and parameter helpers: period bounds, exact hour gaps, rounding, text."""
