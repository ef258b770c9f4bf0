"""Process redelivered order files that correct previously loaded days."""
