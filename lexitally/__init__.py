"""lexitally: a bag-of-words naive Bayes text classifier built from Spark DataFrame jobs.

Documents arrive as a tree of one-document files (``<root>/<split>/<class>/<name>``), as packed
key/value records, or as a message feed. Training counts documents, term occurrences and tokens per
class; scoring adds log priors and log likelihoods per class and keeps the best class per document.
Every step is a function from DataFrames to DataFrames, so Catalyst plans the whole job.
"""

from lexitally.functions.text import STOP_WORDS, TOKEN_PATTERN, Tokenizer
from lexitally.plans.model import NaiveBayesModel, fit

__all__ = ["STOP_WORDS", "TOKEN_PATTERN", "Tokenizer", "NaiveBayesModel", "fit"]
