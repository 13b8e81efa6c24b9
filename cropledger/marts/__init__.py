"""Reporting marts built from the validated warehouse tables."""
