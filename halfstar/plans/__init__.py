"""End-to-end batch jobs that read input paths, run operators and publish the results."""
