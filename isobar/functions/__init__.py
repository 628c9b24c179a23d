"""Column functions: JSON typing, key and time parsing, coordinates, CSV fields."""
