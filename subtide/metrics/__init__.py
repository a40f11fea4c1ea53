"""Business reports over the raw tables: revenue, payments, engagement, churn, support and customers."""
