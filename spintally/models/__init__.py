"""Models trained on the daily counts. Predictions never use data dated after their cutoff."""
