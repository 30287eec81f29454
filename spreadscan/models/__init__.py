"""Statistical models of the KRW premium."""
