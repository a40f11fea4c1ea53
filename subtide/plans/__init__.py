"""Batch jobs that load, build, publish and export the warehouse. Each is safe to rerun after a failure."""
