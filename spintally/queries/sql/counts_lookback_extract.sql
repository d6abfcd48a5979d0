-- uses: lookback_counts
SELECT * FROM lookback_counts
