"""DataFrame transformations. They take no paths; the plans package connects them to storage."""
