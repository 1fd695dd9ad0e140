"""Statistical models fitted to the returns: peer groups, forecasts, risks and anomalies."""
