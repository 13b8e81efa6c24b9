"""Pipelines that run related jobs in dependency order."""
