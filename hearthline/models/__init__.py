"""Features, price regressors, model selection and the model registry."""
