"""Business analytics on the warehouse: trends, customers, products and baskets."""
