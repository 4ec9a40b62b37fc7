"""End-to-end plans: training runs and scoring with a saved model."""
