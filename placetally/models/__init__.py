"""Statistical models. Data is aggregated in Spark; only summaries of a validated or fixed size reach the driver."""
