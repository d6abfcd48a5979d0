"""Batch jobs that orchestrate operators, write their output, and handle failures and restarts."""
