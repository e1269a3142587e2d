"""DataFrame operators of the screener: cleaning, indicators, screens, joins, breadth."""
