"""End-to-end batch jobs that validate inputs, run operators and publish the results."""
