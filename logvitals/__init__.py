"""Batch and streaming service-health analytics over request logs, built on Apache Spark."""
