"""Default-risk models built on Spark ML: feature encoding, training, tuning and explainability."""
