"""Composed jobs: each builds one lazy plan from raw tables to a result table."""
