"""Batch jobs, each composing sources and operators into a single analysis."""
