"""Point-win models: logistic regression, stepwise AIC and LASSO."""
