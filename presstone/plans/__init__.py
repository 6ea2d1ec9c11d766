"""Batch jobs that apply the operators to warehouse tables."""
