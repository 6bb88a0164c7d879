"""Batch jobs that modify the stored layers. Each job commits atomically."""
