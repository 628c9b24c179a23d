"""Writers: the CSV archive, console preview, topic publishing, tables and rejects."""
