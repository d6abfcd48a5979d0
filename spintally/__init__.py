"""Rolling play counters and ranking scores for music radio, on Apache Spark."""
