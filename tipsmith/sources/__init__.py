"""Input readers, schema validation and storage for the four data lake zones."""
