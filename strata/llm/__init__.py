"""Operators for preparing language-model training data: deduplication, language
identification, tokenisation, decontamination, scoring, personal data and web archives."""
