"""Readers for the dashboard's inputs and writers for its stores."""
