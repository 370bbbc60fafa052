"""Typed readers for the billing tables, provider-response parsers and sinks."""
