"""Models for imputing missing offer values, forecasting demand, and clustering hotels and rooms."""
