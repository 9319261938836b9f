"""Statistical models for demand forecasts, missing-record risk, capture rates and invoice anomalies."""
