"""Preparing text corpora for language-model training: cleaning, near and exact copies, scoring,
mixing, packing and sharding, each as a Spark job over whole tables."""
