"""Statistical models fitted to sessions, trades and daily PnL."""
