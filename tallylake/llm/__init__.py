"""Preparation of text corpora for language-model training: deduplication,
quality and toxicity scoring, personal data, source mixing, URL and licence
checks, vector search and tokenization, each as a Spark job."""
