"""Transform raw orders into sales lines: parsing, cleaning and attributing items to partners."""
