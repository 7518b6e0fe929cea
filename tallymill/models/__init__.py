"""Clustering, factorization, topic and genre models trained on vectors and word counts."""
