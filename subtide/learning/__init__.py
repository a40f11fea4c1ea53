"""Machine learning models for lifetime value, churn, payment failure, satisfaction, segmentation and forecasting."""
