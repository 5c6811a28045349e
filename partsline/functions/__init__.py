"""Column functions: text, prices, URLs and page selection."""
