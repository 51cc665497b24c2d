"""Machine learning models for imputing missing listing values and detecting anomalies."""
