"""Model evaluation from prediction logs, regardless of where the models were trained."""
