"""DataFrame → DataFrame operators of the billing, prepaid and collections jobs."""
