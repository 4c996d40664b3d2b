"""Train, score and explain the demand and revenue models with MLlib."""
