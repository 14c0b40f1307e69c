"""Reports on staged invoice lines: revenue, customers, cohorts, products, returns and baskets."""
