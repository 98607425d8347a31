"""Training, evaluation, persistence and inference for demand models."""
