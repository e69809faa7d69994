"""Multi-step jobs: whole dashboard requests, request batches, stores and exports."""
