"""Column expressions shared by the operators: grid cells, exact sums,
statistics, global ranking and size-checked lookup joins."""
