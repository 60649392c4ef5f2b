"""Preparing text corpora for language-model training: quality rules, de-duplication,
benchmark decontamination, pseudonyms, archives, chat formatting and packing."""
