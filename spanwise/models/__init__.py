"""Statistical models fitted to sessions, histories and daily time series."""
