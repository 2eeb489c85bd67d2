"""Logical plans: models, reports, analytics and the batch jobs built on them."""
