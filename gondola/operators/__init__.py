"""DataFrame operators: daily prices, basket comparison, movers, page extraction."""
