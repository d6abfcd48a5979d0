"""Analytics reports: input audits, rankings, audience metrics and listener graphs."""
