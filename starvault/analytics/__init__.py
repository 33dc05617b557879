"""Business reports on stores, customers, products and baskets."""
