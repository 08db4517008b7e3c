"""Silver layer: transform raw text into typed, imputed and flagged listings."""
