"""Analysis of the shop's access log and user events."""
