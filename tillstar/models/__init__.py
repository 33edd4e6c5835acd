"""Models trained on the star schema. Predictive models are evaluated on a later holdout period."""
