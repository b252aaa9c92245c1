"""Models for trip costs, rate quotes, loss risk, expense categories, budgets, lane segments and fuel anomalies."""
