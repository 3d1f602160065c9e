"""Table operators. Each takes DataFrames and returns a DataFrame or a small summary."""
