"""Models trained on plays: song importance and embeddings, listener preferences, segmentation and churn."""
