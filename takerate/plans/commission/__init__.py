"""Jobs that build the curated tables, from normalized orders to the monthly commission report."""
