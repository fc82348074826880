"""Adapters for user-supplied tokenizers and models, plus small models that train on the cluster."""
