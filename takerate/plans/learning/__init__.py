"""Models of partners, customers and products, trained with Spark ML."""
