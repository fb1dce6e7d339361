"""Typed readers for the raw tables, staging, and the synthetic usage feed."""
