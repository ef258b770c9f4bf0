"""Business metrics on partners, customers, products and revenue."""
