"""DataFrame operators: extraction, typing, keys, loads, reports, history and checks."""
