"""Training, evaluation and scoring of tip prediction models."""
