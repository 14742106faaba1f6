"""Relational operators of the classifier: tokens, counts, likelihoods, scores and reports."""
