"""DataFrame-to-DataFrame operators: cleaning, joins, aggregates, windows, features, models and time series."""
