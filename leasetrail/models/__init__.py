"""Statistical models of rent, commute and listing lifetime."""
