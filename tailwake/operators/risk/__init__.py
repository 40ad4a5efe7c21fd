"""Portfolio valuation and risk measures."""
