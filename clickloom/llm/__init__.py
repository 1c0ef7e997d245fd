"""Preparing text corpora for language-model training: de-duplication,
decontamination, scoring, filtering, sharding and packing of documents."""
