"""DataFrame-to-DataFrame operators: cleaning, universe, signals, indicators,
resampling, sentiment, screens, flows and calendar logic."""
