"""DataFrame operators: cleaning, checks, reports, analyses and table rules."""
