"""Graphs of co-purchased products and of partners that share orders or customers."""
