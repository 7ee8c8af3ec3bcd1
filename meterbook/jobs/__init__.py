"""Batch jobs that connect operators to the tables and files they maintain. All are safe to rerun."""
