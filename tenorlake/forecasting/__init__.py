"""Statistical models: volatility, regimes and forecasts without look-ahead bias."""
