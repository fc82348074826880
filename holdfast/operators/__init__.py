"""Reusable DataFrame transformations. They do not read sources or publish outputs.

Some eagerly trigger a Spark job to materialize an intermediate result that they use twice. Several
evaluate their input more than once, so it must be deterministic.
"""
