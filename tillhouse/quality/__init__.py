"""Data tests, freshness checks, profiles and audits."""
