"""DataFrame transformations that are independent of table storage."""
