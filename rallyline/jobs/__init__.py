"""Batch jobs that write to tables or topics. Each takes its inputs and targets as arguments."""
