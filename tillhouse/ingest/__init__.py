"""Raw layer ingestion from JSON exports, uncleaned tables, samples, or seeded synthetic data."""
