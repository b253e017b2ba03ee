"""Models trained on the listing history. Each model is saved, then loaded for inference."""
