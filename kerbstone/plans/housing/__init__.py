"""Housing market pipeline: from quarterly sales and lease archives to price-to-rent ratios."""
