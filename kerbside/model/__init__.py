"""The fare model: distributed gradient-boosted trees, model selection and evaluation."""
